WITH aged AS (
    SELECT mode, route, collected_at::DATE AS collected_date, whole_row,
        epoch_us(collected_at) - epoch_us(prediction_made_at) AS age_micros
    FROM (
        SELECT 'train' AS mode, * FROM raw_train_arrivals
        UNION ALL BY NAME
        SELECT 'bus' AS mode, * FROM raw_bus_predictions
    ) whole_row
)
SELECT mode, route, collected_date, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
    count(*) FILTER (age_micros > 600000000) AS stale_rows, count(*) FILTER (age_micros < 0) AS future_rows,
    median(age_micros) / 1000000 AS median_age_seconds
FROM aged
GROUP BY ALL
