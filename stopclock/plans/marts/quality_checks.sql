-- uses: stg_train_arrivals, stg_bus_predictions, on_time_by_route_hour, unaccepted_routes
WITH filled (model, column_name, checked_rows, filled_rows) AS (
    SELECT 'stg_train_arrivals', unnest(['run_number', 'route', 'minutes_away']), count(*),
        unnest([count(run_number), count(route), count(minutes_away)])
    FROM stg_train_arrivals
    UNION ALL
    SELECT 'stg_bus_predictions', unnest(['route', 'stop_id']), count(*), unnest([count(route), count(stop_id)])
    FROM stg_bus_predictions
    UNION ALL
    SELECT 'on_time_by_route_hour', unnest(['pct_on_time', 'observation_count']), count(*),
        unnest([count(pct_on_time), count(observation_count)])
    FROM on_time_by_route_hour
)
SELECT *, failing_rows = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS check_name, checked_rows,
        checked_rows - filled_rows AS failing_rows, 0 AS bad_values
    FROM filled
    UNION ALL
    SELECT 'stg_train_arrivals', 'route', 'accepted_values', (SELECT count(*) FROM stg_train_arrivals),
        coalesce(sum(row_count), 0)::BIGINT, count(*)
    FROM unaccepted_routes
)
