-- uses: arrivals, raw_rows
SELECT a.mode, a.vehicle, a.stop_id, a.predicted_arrival, a.route, a.destination,
    a.collected_at AS last_seen_at, p.collected_at AS next_poll_at
FROM arrivals a
ASOF JOIN (SELECT DISTINCT mode, stop_id, collected_at FROM raw_rows WHERE collected_at IS NOT NULL) p
    ON p.mode = a.mode AND p.stop_id = a.stop_id AND p.collected_at >= a.collected_at + INTERVAL 300 SECONDS
WHERE a.vehicle IS NOT NULL AND epoch(a.predicted_arrival - p.collected_at) >= 300
