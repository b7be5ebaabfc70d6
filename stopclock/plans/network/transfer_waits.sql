-- uses: arrivals, walkable_pairs
WITH buses AS (SELECT DISTINCT stop_id, predicted_arrival AS leaves_at FROM arrivals WHERE mode = 'bus'),
riders AS (
    SELECT from_id, to_id, predicted_arrival
    FROM arrivals JOIN walkable_pairs ON from_id = stop_id
    WHERE mode = 'train' AND to_id IN (SELECT stop_id FROM buses)
), waits AS (
    SELECT from_id, to_id, epoch(leaves_at - predicted_arrival) AS waited
    FROM riders ASOF LEFT JOIN buses ON stop_id = to_id AND leaves_at >= predicted_arrival + INTERVAL 3 MINUTES
)
SELECT from_id AS train_stop_id, to_id AS bus_stop_id, count(*) AS train_arrivals,
    count(*) FILTER (waited <= 3600) AS connections,
    avg(waited) FILTER (waited <= 3600) / 60 AS avg_wait_minutes,
    max(waited) FILTER (waited <= 3600) / 60 AS max_wait_minutes
FROM waits
GROUP BY ALL
