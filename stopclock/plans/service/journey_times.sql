-- uses: trip_arrivals
WITH rides AS (
    SELECT a.mode, a.route, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
        a.predicted_arrival AS starts, b.predicted_arrival AS ends,
        time_bucket(INTERVAL 5 MINUTES, a.predicted_arrival) - unnest(range(25)) * INTERVAL 5 MINUTES AS turns_up
    FROM trip_arrivals a JOIN trip_arrivals b USING (mode, vehicle, trip_number)
    WHERE a.stop_id <> b.stop_id AND a.predicted_arrival < b.predicted_arrival
), taken AS (
    SELECT *, epoch(starts - turns_up) / 60 AS wait, epoch(ends - turns_up) / 60 AS journey
    FROM rides
    WHERE starts <= turns_up + INTERVAL 120 MINUTES
    QUALIFY row_number() OVER (PARTITION BY mode, route, from_stop_id, to_stop_id, turns_up ORDER BY starts, ends) = 1
)
SELECT mode, route, from_stop_id, to_stop_id, if(isodow(turns_up) <= 5, 'weekday', 'weekend') AS day_type,
    hour(turns_up) AS hour_of_day, count(*) AS journeys, avg(wait) AS avg_wait_minutes,
    avg(journey) AS avg_journey_minutes, quantile_cont(journey, 0.9) AS p90_journey_minutes
FROM taken
GROUP BY ALL
