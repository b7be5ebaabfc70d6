-- uses: arrivals
-- Every arrival with its place in its series and the gap before it, however short or long.
SELECT *, row_number() OVER series AS place, lag(vehicle) OVER series AS previous_vehicle,
    lag(is_delayed) OVER series AS previous_delayed, lag(predicted_arrival) OVER series AS previous_arrival,
    date_diff('minute', previous_arrival, predicted_arrival) AS gap_minutes
FROM arrivals
WINDOW series AS (PARTITION BY mode, route, stop_id, destination ORDER BY predicted_arrival, collected_at, vehicle)
