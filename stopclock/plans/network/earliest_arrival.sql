-- uses: all_calls, stop_complexes
WITH RECURSIVE calls AS (FROM all_calls WHERE service_date = '2024-03-05'),
moves AS (
    SELECT a.stop_id AS from_id, b.stop_id AS to_id, a.scheduled_at AS leaves_at, b.scheduled_at AS arrives_at
    FROM calls a JOIN calls b USING (trip_id)
    WHERE a.stop_sequence < b.stop_sequence AND a.scheduled_at <= b.scheduled_at
    UNION ALL
    SELECT a.stop_id, b.stop_id, NULL, NULL FROM stop_complexes a JOIN stop_complexes b USING (complex_id)
), best (stop_id, earliest_at) USING KEY (stop_id) AS (
    SELECT stop_id, TIMESTAMP '2024-03-05 07:00:00' FROM gtfs_stops WHERE stop_id = '1000'
    UNION ALL
    SELECT to_id, min(coalesce(arrives_at, here.earliest_at + INTERVAL 300 SECONDS)) AS there_at
    FROM best here
    JOIN moves ON from_id = here.stop_id AND (leaves_at IS NULL OR leaves_at >= here.earliest_at)
    LEFT JOIN recurring.best known ON known.stop_id = to_id
    GROUP BY to_id
    HAVING (there_at >= min(known.earliest_at)) IS NOT TRUE
)
SELECT stop_id, earliest_at, date_diff('second', TIMESTAMP '2024-03-05 07:00:00', earliest_at) AS travel_seconds
FROM gtfs_stops LEFT JOIN best USING (stop_id)
