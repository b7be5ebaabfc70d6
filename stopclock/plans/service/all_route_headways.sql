-- uses: arrivals
WITH gaps AS (
    SELECT *, date_diff(
        'minute', lag(predicted_arrival) OVER (PARTITION BY mode, stop_id ORDER BY predicted_arrival), predicted_arrival
    ) AS gap
    FROM arrivals
    WHERE stop_id IS NOT NULL
)
SELECT mode, stop_id, date_trunc('hour', predicted_arrival) AS arrival_hour, count(*) AS arrivals,
    count(DISTINCT route) AS route_count, count(*) FILTER (gap <= 120) AS gap_count,
    avg(gap) FILTER (gap <= 120) AS avg_gap_minutes, max(gap) FILTER (gap <= 120) AS max_gap_minutes
FROM gaps
GROUP BY ALL
