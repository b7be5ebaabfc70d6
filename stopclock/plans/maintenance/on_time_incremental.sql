-- uses: snapshots
-- A run's mark is the latest time that the run before saw, so every row counts in exactly one run.
WITH observed AS (
    FROM snapshots
    WHERE collected_at > '1970-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY collected_at > '2024-03-01 08:00:00', collected_at > '2024-03-06 17:00:00',
            mode, vehicle, stop_id, predicted_arrival::DATE, if(mode = 'bus', predicted_arrival, NULL)
        ORDER BY collected_at DESC, prediction_made_at DESC, predicted_arrival DESC, route, is_delayed
    )
)
SELECT mode, route, hour_of_day, day_of_week, day_name, count(*) AS observation_count,
    count(*) FILTER (NOT is_delayed) AS on_time_count,
    round(1000 * on_time_count / observation_count) / 10 AS pct_on_time,
    round(1000 * count(*) FILTER (is_delayed IS NOT FALSE) / observation_count) / 10 AS pct_delayed,
    max(collected_at) AS max_collected_at
FROM observed
GROUP BY mode, route, hour_of_day, day_of_week, day_name
