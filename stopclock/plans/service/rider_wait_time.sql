-- uses: headways
SELECT mode, route, stop_id, destination, if(day_of_week IN (0, 6), 'weekend', 'weekday') AS day_type, hour_of_day,
    count(*) AS observation_count, avg(h) AS mean_headway_minutes,
    sum(h * h) / (2 * sum(h)) AS expected_wait_minutes,
    sum(h * h) / (2 * sum(h)) - avg(h) / 2 AS excess_wait_minutes, stddev_pop(h) / avg(h) AS headway_cv
FROM (SELECT *, headway_minutes AS h FROM headways)
GROUP BY ALL
