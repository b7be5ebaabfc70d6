-- uses: arrivals
WITH RECURSIVE late AS (
    SELECT recency AS id, mode, vehicle, stop_id, predicted_arrival AS due, route
    FROM arrivals
    WHERE is_delayed AND vehicle IS NOT NULL AND route IS NOT NULL AND stop_id IS NOT NULL
), causes AS (
    SELECT a.id, p.id AS parent, 1 AS preference, p.due, p.stop_id AS tie
    FROM late a JOIN late p USING (mode, vehicle)
    WHERE p.due < a.due AND p.due >= a.due - INTERVAL 30 MINUTES
    UNION ALL
    SELECT a.id, p.id, 2, p.due, p.vehicle
    FROM late a JOIN late p USING (mode, route, stop_id)
    WHERE p.due < a.due AND p.due >= a.due - INTERVAL 30 MINUTES
), parents AS (
    SELECT id, first(parent ORDER BY preference, due DESC, tie) AS parent FROM causes GROUP BY id
), tree AS (
    SELECT id AS root, id, 0::BIGINT AS links FROM late ANTI JOIN parents USING (id)
    UNION ALL
    SELECT root, parents.id, links + 1 FROM tree JOIN parents ON parents.parent = tree.id
)
SELECT r.mode, r.vehicle, r.stop_id, r.due AS predicted_arrival, r.route, count(*) AS arrivals,
    count(DISTINCT a.vehicle) AS vehicle_count, count(DISTINCT a.stop_id) AS stop_count,
    max(links) AS depth, max(a.due) AS ended_at
FROM tree JOIN late r ON r.id = tree.root JOIN late a ON a.id = tree.id
GROUP BY ALL
