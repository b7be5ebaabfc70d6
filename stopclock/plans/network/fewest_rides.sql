-- uses: complex_calls
WITH RECURSIVE one_ride AS (
    SELECT DISTINCT a.complex_id AS from_id, b.complex_id AS to_id
    FROM complex_calls a JOIN complex_calls b ON a.trip_id = b.trip_id AND a.seq < b.seq
), reached (complex_id, rides) USING KEY (complex_id) AS (
    SELECT complex_id, 0::BIGINT FROM stop_complexes WHERE stop_id = '1000'
    UNION ALL
    SELECT DISTINCT to_id, rides + 1
    FROM reached JOIN one_ride ON from_id = complex_id
    WHERE to_id NOT IN (SELECT complex_id FROM recurring.reached)
)
SELECT stop_id, rides FROM stop_complexes LEFT JOIN reached USING (complex_id)
