-- Every prediction object in the landed responses, with its two times parsed.
WITH responses AS (
    SELECT 'train' AS mode, *, '$.ctatt.eta' AS path, ['arrT', 'prdt'] AS time_keys FROM train_responses
    UNION ALL
    SELECT 'bus', *, '$."bustime-response".prd', ['prdtm', 'tmstmp'] FROM bus_responses
), elements AS (
    SELECT mode, response_id, collected_at, time_keys,
        unnest(try_cast(json_extract(try_cast(payload AS JSON), path) AS JSON[])) AS item
    FROM responses
), timed AS (
    SELECT *, list_transform([item ->> time_keys[1], item ->> time_keys[2]], lambda text: CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?')
            THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(text, '\d{8} \d\d:\d\d') THEN try_strptime(text, '%Y%m%d %H:%M')
    END) AS times
    FROM elements
    WHERE json_type(item) = 'OBJECT'
)
SELECT mode, response_id, collected_at, item, times[1] AS predicted_arrival, times[2] AS prediction_made_at
FROM timed
