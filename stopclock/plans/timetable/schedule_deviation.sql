-- uses: arrivals, all_calls
WITH calls AS (
    SELECT *, unnest(generate_series(
        (epoch(scheduled_at)::BIGINT - 1800) // 3600, (epoch(scheduled_at)::BIGINT + 1800) // 3600
    )) AS near_hour
    FROM all_calls
)
SELECT mode, vehicle, a.stop_id, predicted_arrival, route, is_delayed, trip_id, scheduled_at,
    epoch(predicted_arrival - scheduled_at) AS deviation_seconds
FROM arrivals a
LEFT JOIN calls c ON c.route_id = a.route AND c.stop_id = a.stop_id
    AND near_hour = epoch_us(predicted_arrival) // 3600000000 AND abs(epoch(predicted_arrival - scheduled_at)) <= 1800
QUALIFY row_number() OVER (PARTITION BY recency ORDER BY abs(deviation_seconds), scheduled_at, trip_id) = 1
