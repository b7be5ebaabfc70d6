-- uses: screened_rows
-- The staged rows of both modes in one shape. Of any two, the one with the lower recency counts as later.
SELECT *, row_number() OVER (
    ORDER BY collected_at DESC, prediction_made_at DESC, predicted_arrival DESC,
        route, stop_name, destination, is_delayed
) AS recency
FROM (
    SELECT mode, coalesce(run_number, vehicle_id) AS vehicle, run_number, vehicle_id, route,
        coalesce(station_name, stop_name) AS stop_name, stop_id,
        coalesce(dest_name, route_direction) AS destination, predicted_arrival, prediction_made_at,
        collected_at, is_delayed, hour_of_day, day_of_week, day_name, minutes_away
    FROM screened_rows
    WHERE outcome = 'kept'
)
