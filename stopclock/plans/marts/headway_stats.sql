-- uses: headways
SELECT mode, route, stop_id, stop_name, destination, hour_of_day, day_of_week, day_name, collected_date,
    count(*) AS observation_count,
    round(sum(10 * headway_minutes) / count(*)) / 10 AS avg_headway_minutes,
    round(quantile_cont(10 * headway_minutes, 0.9)) / 10 AS p90_headway_minutes,
    max(headway_minutes) AS max_headway_minutes
FROM headways
GROUP BY ALL
