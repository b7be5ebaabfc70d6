-- uses: raw_rows
WITH tracked AS (SELECT DISTINCT mode, place_id, true AS listed FROM tracked_stops)
SELECT mode, place_id, listed IS NOT NULL AS is_tracked, count(table_name) AS raw_rows,
    count(table_name) FILTER (listed AND (mode = 'bus' OR route IN ('Red', 'Brn', 'P'))) AS in_scope_rows,
    max(collected_at) AS last_collected_at
FROM raw_rows FULL JOIN tracked USING (mode, place_id)
GROUP BY ALL
