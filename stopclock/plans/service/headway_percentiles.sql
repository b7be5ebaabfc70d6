-- uses: headways
SELECT CASE grouping(route, stop_id) WHEN 0 THEN 'series' WHEN 1 THEN 'route' ELSE 'mode' END AS level,
    mode, route, stop_id, destination, count(*) AS observation_count,
    quantile_cont(headway_minutes, 0.5) AS p50_minutes, quantile_cont(headway_minutes, 0.9) AS p90_minutes,
    quantile_cont(headway_minutes, 0.99) AS p99_minutes
FROM headways
GROUP BY GROUPING SETS ((mode, route, stop_id, destination), (mode, route), (mode))
