-- uses: headway_stats, on_time_by_route_hour, train_feed_ingest, bus_feed_ingest
WITH trains AS (FROM raw_train_arrivals UNION ALL FROM train_feed_ingest),
buses AS (FROM raw_bus_predictions UNION ALL FROM bus_feed_ingest),
lookback AS (SELECT max(collected_date) - 1 AS first_date FROM headway_stats),
mark AS (SELECT coalesce(max(max_collected_at), '1970-01-01') AS latest FROM on_time_by_route_hour),
delta AS (
    WITH raw_train_arrivals AS (FROM trains), raw_bus_predictions AS (FROM buses)
    FROM ${headway_stats} WHERE collected_date >= (SELECT first_date FROM lookback)
),
new_counts AS (
    WITH raw_train_arrivals AS (FROM trains WHERE collected_at > (SELECT latest FROM mark)),
    raw_bus_predictions AS (FROM buses WHERE collected_at > (SELECT latest FROM mark))
    FROM ${on_time_by_route_hour}
),
updated_stats AS (
    FROM (SELECT 1 AS run, * FROM headway_stats UNION ALL SELECT 2, * FROM delta)
    QUALIFY run = max(run) OVER (
        PARTITION BY mode, route, stop_id, destination, hour_of_day, day_of_week, collected_date
    )
)
SELECT mode, route, count(run) AS headway_rows,
    sum(if(run IS NULL, 0, observation_count))::BIGINT AS headway_observations,
    max(collected_date) AS last_headway_date,
    sum(if(run IS NULL, observation_count, 0))::BIGINT AS on_time_observations,
    sum(coalesce(on_time_count, 0))::BIGINT AS on_time_count,
    max(max_collected_at) AS max_collected_at
FROM (FROM updated_stats UNION ALL BY NAME FROM on_time_by_route_hour UNION ALL BY NAME FROM new_counts)
GROUP BY ALL
