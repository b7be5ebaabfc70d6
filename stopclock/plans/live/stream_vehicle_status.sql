-- uses: snapshots
SELECT mode, vehicle, route, destination, stop_id, predicted_arrival, prediction_made_at, collected_at, is_delayed,
    count(*) OVER (PARTITION BY mode, vehicle) AS snapshot_count
FROM snapshots
WHERE vehicle IS NOT NULL AND stop_id IS NOT NULL AND collected_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY mode, vehicle
    ORDER BY prediction_made_at DESC, predicted_arrival, collected_at DESC, stop_id, route, destination, is_delayed
)
