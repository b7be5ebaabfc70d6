-- uses: selected_rows
SELECT mode, route, destination, stop_name, collected_date,
    sum(weight)::BIGINT AS observation_count, round(sum(avg_tenths) / sum(weight)) / 10 AS avg_headway_minutes,
    round(sum(p90_tenths) / sum(weight)) / 10 AS p90_headway_minutes, max(longest) AS max_headway_minutes
FROM selected_rows
WHERE collected_date >= '2024-02-11' AND day_of_week BETWEEN 1 AND 5 AND hour_of_day BETWEEN 7 AND 9
GROUP BY ALL
