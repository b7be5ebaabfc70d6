-- uses: screened_rows
SELECT vehicle_id, route, route_direction, stop_id, stop_name, destination,
    predicted_arrival, prediction_made_at, collected_at, is_delayed, prediction_type,
    minutes_away, prediction_hour, day_of_week, hour_of_day, day_name
FROM screened_rows
WHERE mode = 'bus' AND outcome = 'kept'
