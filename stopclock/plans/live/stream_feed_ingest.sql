-- uses: train_feed_ingest, bus_feed_ingest
SELECT 'train' AS mode, run_number AS vehicle, route, stop_id, station_name AS stop_name, dest_name AS destination,
    predicted_arrival, prediction_made_at, is_delayed, collected_at
FROM train_feed_ingest
UNION ALL
SELECT 'bus', vehicle_id, route, stop_id, stop_name, route_direction,
    predicted_arrival, prediction_made_at, is_delayed, collected_at
FROM bus_feed_ingest
