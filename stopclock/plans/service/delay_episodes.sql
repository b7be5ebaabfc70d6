-- uses: arrival_gaps
WITH runs AS (
    SELECT *, max(place) FILTER ((previous_delayed AND gap_minutes <= 120) IS NOT TRUE) OVER (
        PARTITION BY mode, route, stop_id, destination ORDER BY place
    ) AS first_place
    FROM arrival_gaps
    WHERE is_delayed
)
SELECT mode, route, stop_id, destination,
    row_number() OVER (PARTITION BY mode, route, stop_id, destination ORDER BY first_place) AS episode_number,
    min(predicted_arrival) AS started_at, max(predicted_arrival) AS ended_at,
    count(*) AS arrivals, count(DISTINCT vehicle) AS vehicle_count
FROM runs
GROUP BY mode, route, stop_id, destination, first_place
HAVING count(*) >= 2
