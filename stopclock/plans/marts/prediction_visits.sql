-- uses: visit_snapshots
SELECT mode, vehicle, stop_id,
    row_number() OVER (PARTITION BY mode, vehicle, stop_id ORDER BY visit_start) AS visit_number,
    count(*) AS snapshot_count, visit_start AS earliest_predicted, max(predicted_arrival) AS latest_predicted,
    min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM visit_snapshots
GROUP BY mode, vehicle, stop_id, visit_start
