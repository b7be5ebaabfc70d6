-- uses: stg_train_arrivals
SELECT 'stg_train_arrivals' AS model, 'route' AS column_name, route AS value, count(*) AS row_count
FROM stg_train_arrivals
WHERE route NOT IN ('Red', 'Blue', 'Brn', 'G', 'Org', 'P', 'Pink', 'Y')
GROUP BY route
