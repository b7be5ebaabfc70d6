-- Both raw tables in one shape. A blocking row holds a value that fails a declared check.
SELECT 'train' AS mode, 'raw_train_arrivals' AS table_name, run_number AS vehicle, route, stop_id,
    station_id AS place_id, station_name AS stop_name, collected_at,
    epoch_us(time_bucket(INTERVAL 10 MINUTES, collected_at)) // 600000000 AS slot,
    run_number IS NULL OR (route IN ('Red', 'Blue', 'Brn', 'G', 'Org', 'P', 'Pink', 'Y')) IS NOT TRUE AS blocking
FROM raw_train_arrivals
UNION ALL
SELECT 'bus', 'raw_bus_predictions', vehicle_id, route, stop_id, stop_id, stop_name, collected_at,
    epoch_us(time_bucket(INTERVAL 10 MINUTES, collected_at)) // 600000000, route IS NULL OR stop_id IS NULL
FROM raw_bus_predictions
