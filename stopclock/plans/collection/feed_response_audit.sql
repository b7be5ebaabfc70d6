-- uses: feed_objects
WITH responses AS (
    SELECT 'train' AS mode, *, try_cast(payload AS JSON) AS body, body -> '$.ctatt.eta' AS items
    FROM train_responses
    UNION ALL
    SELECT 'bus', *, try_cast(payload AS JSON) AS body, body -> '$."bustime-response".prd'
    FROM bus_responses
), counted AS (
    SELECT mode, response_id, count(*) AS objects,
        count(*) FILTER (predicted_arrival IS NULL OR prediction_made_at IS NULL) AS bad_times
    FROM feed_objects
    GROUP BY ALL
)
SELECT mode, response_id, collected_at,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_array'
        WHEN json_array_length(items) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    coalesce(objects, 0) AS prediction_count, coalesce(bad_times, 0) AS bad_time_count
FROM responses LEFT JOIN counted USING (mode, response_id)
