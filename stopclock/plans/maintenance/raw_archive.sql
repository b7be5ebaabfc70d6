-- uses: raw_rows
SELECT table_name, collected_at::DATE AS collected_date, count(*) AS row_count,
    min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM raw_rows
WHERE collected_at < '2024-03-05 08:00:00'
GROUP BY ALL
