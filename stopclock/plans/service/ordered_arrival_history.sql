-- uses: arrivals
SELECT row_number() OVER (ORDER BY collected_at DESC, mode, vehicle, stop_id, predicted_arrival) AS position,
    mode, vehicle, route, stop_id, stop_name, destination, predicted_arrival, collected_at, is_delayed
FROM arrivals
