-- uses: raw_rows, clean_trains, clean_buses
WITH sizes AS (
    WITH raw_train_arrivals AS (FROM clean_trains), raw_bus_predictions AS (FROM clean_buses)
    FROM ${mart_sizes}
), placed AS (
    SELECT table_name, mode, CASE
        WHEN blocking THEN 'quarantine' WHEN collected_at < '2024-03-05 08:00:00' THEN 'archive' ELSE 'raw'
    END AS area
    FROM raw_rows
), logs AS (
    SELECT unnest(['quarantine', 'archive', 'raw']) AS area, table_name
    FROM (VALUES ('raw_train_arrivals'), ('raw_bus_predictions')) AS raw_tables (table_name)
)
SELECT area, table_name, count(mode) AS row_count FROM logs LEFT JOIN placed USING (area, table_name) GROUP BY ALL
UNION ALL SELECT 'mart', model, row_count FROM sizes
UNION ALL SELECT 'export', model, row_count FROM sizes WHERE is_served
