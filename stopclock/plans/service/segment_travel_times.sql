-- uses: trip_arrivals
SELECT mode, route, destination, from_stop_id, stop_id AS to_stop_id, hour(left_at) AS hour_of_day,
    count(*) AS passages, quantile_cont(epoch(predicted_arrival - left_at), 0.5) AS median_seconds,
    quantile_cont(epoch(predicted_arrival - left_at), 0.9) AS p90_seconds
FROM trip_arrivals
WHERE continues AND from_stop_id <> stop_id
GROUP BY ALL
