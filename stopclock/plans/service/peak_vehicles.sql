-- uses: vehicle_trips
WITH lasting AS (
    SELECT *, started_at::DATE AS trip_date FROM vehicle_trips WHERE ended_at > started_at
), at_each_start AS (
    SELECT t.*, count(*) AS under_way
    FROM lasting t JOIN lasting o USING (mode, route, trip_date)
    WHERE o.started_at <= t.started_at AND t.started_at < o.ended_at
    GROUP BY ALL
)
SELECT mode, route, trip_date, count(*) AS trip_count, count(DISTINCT vehicle) AS vehicle_count,
    sum(epoch(ended_at - started_at)) / 3600 AS vehicle_hours, max(under_way) AS peak_vehicles,
    first(started_at ORDER BY under_way DESC, started_at) AS peak_at
FROM at_each_start
GROUP BY ALL
