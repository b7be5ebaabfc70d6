-- uses: selected_rows, stop_catalog
WITH cells AS (
    SELECT mode, route, destination, stop_name, day_of_week, hour_of_day, sum(weight) AS n, max(longest) AS longest,
        round(sum(avg_tenths) / sum(weight)) AS cell_avg, round(sum(p90_tenths) / sum(weight)) AS cell_p90
    FROM selected_rows
    WHERE collected_date >= '2024-03-05' AND day_of_week IN (0, 6)
    GROUP BY ALL
)
SELECT s.mode, s.route, s.destination, s.stop_name, coalesce(sum(n), 0)::BIGINT AS observation_count,
    round_even(sum(cell_avg * n) / sum(n), 0) / 10 AS avg_headway_minutes,
    round_even(sum(cell_p90 * n) / sum(n), 0) / 10 AS p90_headway_minutes, max(longest) AS max_headway_minutes
FROM stop_catalog s
LEFT JOIN cells c ON s.mode = c.mode AND s.route = c.route AND s.destination = c.destination
    AND s.stop_name IS NOT DISTINCT FROM c.stop_name
GROUP BY ALL
