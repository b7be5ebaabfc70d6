-- Each key ends up with its rows from the last run whose delta had that key.
WITH trains AS (FROM raw_train_arrivals), buses AS (FROM raw_bus_predictions),
first_run AS (
    WITH raw_train_arrivals AS (FROM trains WHERE collected_at <= '2024-03-01 08:00:00'),
    raw_bus_predictions AS (FROM buses WHERE collected_at <= '2024-03-01 08:00:00')
    SELECT 1 AS run, * FROM ${headway_stats}
), two_runs AS (
    WITH raw_train_arrivals AS (
        FROM trains WHERE collected_at BETWEEN '2024-02-23 08:00:00' AND '2024-03-06 17:00:00'
    ), raw_bus_predictions AS (
        FROM buses WHERE collected_at BETWEEN '2024-02-23 08:00:00' AND '2024-03-06 17:00:00'
    )
    FROM first_run
    UNION ALL
    SELECT 2, * FROM ${headway_stats}
    WHERE (collected_date < (SELECT max(collected_date) - 1 FROM first_run)) IS NOT TRUE
), three_runs AS (
    WITH raw_train_arrivals AS (FROM trains WHERE collected_at >= '2024-02-28 17:00:00'),
    raw_bus_predictions AS (FROM buses WHERE collected_at >= '2024-02-28 17:00:00')
    FROM two_runs
    UNION ALL
    SELECT 3, * FROM ${headway_stats}
    WHERE (collected_date < (SELECT max(collected_date) - 1 FROM two_runs)) IS NOT TRUE
)
SELECT * EXCLUDE (run)
FROM three_runs
QUALIFY run = max(run) OVER (
    PARTITION BY mode, route, stop_id, destination, hour_of_day, day_of_week, collected_date
)
