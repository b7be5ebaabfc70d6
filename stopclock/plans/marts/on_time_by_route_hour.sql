-- uses: on_time_observations
SELECT mode, route, hour_of_day, day_of_week, day_name, count(*) AS observation_count,
    count(*) FILTER (NOT is_delayed) AS on_time_count,
    round(1000 * on_time_count / observation_count) / 10 AS pct_on_time,
    round(1000 * count(*) FILTER (is_delayed) / observation_count) / 10 AS pct_delayed,
    max(collected_at) AS max_collected_at
FROM on_time_observations
GROUP BY mode, route, hour_of_day, day_of_week, day_name
