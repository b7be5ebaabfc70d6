-- uses: headways
SELECT mode, route, hour_of_day, count(*) AS observation_count, quantile_cont(headway_minutes, 0.5) AS p50_minutes,
    quantile_cont(headway_minutes, 0.9) AS p90_minutes, quantile_cont(headway_minutes, 0.99) AS p99_minutes
FROM headways
GROUP BY ALL
