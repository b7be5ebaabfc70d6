-- uses: headway_stats
SELECT mode, route, destination, stop_name,
    dense_rank() OVER (PARTITION BY mode, route ORDER BY destination) AS destination_position,
    row_number() OVER (PARTITION BY mode, route, destination ORDER BY stop_name) AS stop_position,
    coalesce(string_agg(DISTINCT stop_id, ',' ORDER BY stop_id), '') AS stop_ids,
    count(DISTINCT stop_id) AS stop_count
FROM headway_stats
WHERE route IS NOT NULL AND destination IS NOT NULL
GROUP BY mode, route, destination, stop_name
