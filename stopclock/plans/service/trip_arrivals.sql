-- uses: arrivals
WITH followed AS (
    SELECT *, lag(stop_id) OVER duty AS from_stop_id, lag(predicted_arrival) OVER duty AS left_at,
        (lag(route) OVER duty = route AND lag(destination) OVER duty = destination
            AND predicted_arrival <= left_at + INTERVAL 30 MINUTES) IS TRUE AS continues
    FROM arrivals
    WHERE vehicle IS NOT NULL AND route IS NOT NULL AND destination IS NOT NULL AND stop_id IS NOT NULL
    WINDOW duty AS (PARTITION BY mode, vehicle ORDER BY predicted_arrival, stop_id)
)
SELECT *, count(*) FILTER (NOT continues) OVER (
    PARTITION BY mode, vehicle ORDER BY predicted_arrival, stop_id
) AS trip_number
FROM followed
