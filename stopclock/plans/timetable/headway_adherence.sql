-- uses: headways, promised_headways
WITH observed AS (
    SELECT mode, route, stop_id, predicted_arrival::DATE AS arrival_date, count(*) AS observed_count,
        sum(headway_minutes * headway_minutes) / (2 * sum(headway_minutes)) AS observed_wait_minutes
    FROM headways
    GROUP BY ALL
), promised AS (
    SELECT route_id AS route, stop_id, scheduled_at::DATE AS arrival_date, count(*) AS scheduled_count,
        sum(h * h) / (2 * sum(h)) AS scheduled_wait_minutes
    FROM promised_headways
    GROUP BY ALL
)
SELECT mode, route, stop_id, arrival_date, observed_count, scheduled_count, observed_wait_minutes,
    scheduled_wait_minutes, observed_wait_minutes / scheduled_wait_minutes AS wait_ratio
FROM observed JOIN promised USING (route, stop_id, arrival_date)
WHERE arrival_date BETWEEN '2024-03-04' AND '2024-03-10'
