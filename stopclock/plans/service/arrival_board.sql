-- uses: snapshots
WITH known AS (
    SELECT *, date_trunc('hour', collected_at + INTERVAL 15 MINUTES) AS board_time
    FROM snapshots
    WHERE vehicle IS NOT NULL AND stop_id IS NOT NULL
        AND collected_at <= board_time AND collected_at > board_time - INTERVAL 15 MINUTES
    QUALIFY recency = min(recency) OVER (PARTITION BY board_time, mode, stop_id, vehicle)
)
SELECT board_time, mode, stop_id,
    row_number() OVER (PARTITION BY board_time, mode, stop_id ORDER BY predicted_arrival, vehicle) AS position,
    vehicle, route, destination, predicted_arrival, is_delayed
FROM known
WHERE predicted_arrival >= board_time
QUALIFY position <= 3
