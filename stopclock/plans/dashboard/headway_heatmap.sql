-- uses: selected_rows
SELECT mode, route, destination, stop_name, day_of_week, day_name, hour_of_day,
    sum(weight)::BIGINT AS observation_count, round(sum(avg_tenths) / sum(weight)) / 10 AS avg_headway_minutes,
    round(sum(p90_tenths) / sum(weight)) / 10 AS p90_headway_minutes, max(longest) AS max_headway_minutes
FROM selected_rows
GROUP BY ALL
