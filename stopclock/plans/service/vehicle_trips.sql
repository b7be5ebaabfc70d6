-- uses: trip_arrivals
SELECT mode, vehicle, trip_number, route, destination,
    min(predicted_arrival) AS started_at, max(predicted_arrival) AS ended_at,
    first(stop_id ORDER BY predicted_arrival, stop_id) AS first_stop_id,
    last(stop_id ORDER BY predicted_arrival, stop_id) AS last_stop_id,
    count(*) AS arrivals, count(*) FILTER (is_delayed) AS delayed_arrivals
FROM trip_arrivals
GROUP BY ALL
