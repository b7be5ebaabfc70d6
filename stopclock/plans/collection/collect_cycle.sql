-- uses: raw_rows, train_feed_ingest, bus_feed_ingest
SELECT table_name, collected_at::DATE AS collected_date, count(*) AS row_count,
    count(*) FILTER (is_new) AS appended_rows, max(collected_at) AS last_collected_at
FROM (
    SELECT table_name, collected_at, false AS is_new FROM raw_rows
    UNION ALL SELECT 'raw_train_arrivals', collected_at, true FROM train_feed_ingest
    UNION ALL SELECT 'raw_bus_predictions', collected_at, true FROM bus_feed_ingest
)
GROUP BY ALL
