-- uses: complex_calls
-- The weighted links between complexes along which their importance flows.
SELECT complex_id AS from_id, to_id, count(*) AS weight
FROM (SELECT *, lead(complex_id) OVER (PARTITION BY trip_id ORDER BY seq, stop_id) AS to_id FROM complex_calls)
WHERE complex_id <> to_id
GROUP BY ALL
