-- uses: raw_rows
SELECT table_name, collected_at::DATE AS collected_date,
    count(*) FILTER (NOT expired) AS retained_rows, count(*) FILTER (expired) AS deleted_rows,
    min(collected_at) FILTER (NOT expired) AS first_retained_at
FROM (SELECT *, (collected_at < '2024-03-05 08:00:00') IS TRUE AS expired FROM raw_rows)
GROUP BY ALL
