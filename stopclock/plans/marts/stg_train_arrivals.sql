-- uses: screened_rows
SELECT run_number, route, stop_id, station_id, station_name, stop_desc, dest_name, direction,
    predicted_arrival, prediction_made_at, collected_at, is_delayed, is_scheduled, is_fault, heading,
    minutes_away, prediction_hour, day_of_week, hour_of_day, day_name
FROM screened_rows
WHERE mode = 'train' AND outcome = 'kept'
