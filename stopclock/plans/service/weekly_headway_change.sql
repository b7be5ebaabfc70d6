-- uses: headways
WITH weekly AS (
    SELECT mode, route, stop_id, destination, date_trunc('week', collected_date)::DATE AS week_start,
        count(*) AS observation_count, avg(headway_minutes) AS avg_headway_minutes
    FROM headways
    WHERE collected_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.avg_headway_minutes AS previous_avg_minutes,
    w.avg_headway_minutes / p.avg_headway_minutes AS change_ratio
FROM weekly w
LEFT JOIN weekly p ON p.week_start + 7 = w.week_start
    AND (p.mode, p.route, p.stop_id, p.destination) IS NOT DISTINCT FROM (w.mode, w.route, w.stop_id, w.destination)
