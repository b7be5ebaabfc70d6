-- uses: schedule_deviation
SELECT mode, route, hour(predicted_arrival) AS hour_of_day, count(*) AS arrivals,
    count(*) - count(d) AS unmatched_count, count(*) FILTER (d < -60) AS early_count,
    count(*) FILTER (d BETWEEN -60 AND 300) AS on_time_count, count(*) FILTER (d > 300) AS late_count,
    count(*) FILTER (is_delayed) AS flagged_count, count(*) FILTER (is_delayed AND d > 300) AS late_flagged_count,
    100 * count(*) FILTER (d BETWEEN -60 AND 300) / nullif(count(d), 0) AS pct_on_time,
    avg(d) AS avg_deviation_seconds
FROM (SELECT *, deviation_seconds AS d FROM schedule_deviation)
GROUP BY ALL
