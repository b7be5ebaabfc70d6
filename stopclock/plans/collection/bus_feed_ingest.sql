-- uses: feed_objects
SELECT item ->> 'vid' AS vehicle_id, item ->> 'rt' AS route, item ->> 'rtdir' AS route_direction,
    item ->> 'stpid' AS stop_id, item ->> 'stpnm' AS stop_name, item ->> 'des' AS destination,
    predicted_arrival, prediction_made_at,
    if(json_exists(item, 'dly'), try_cast(item ->> 'dly' AS BOOLEAN), false) AS is_delayed,
    if(json_exists(item, 'typ'), item ->> 'typ', 'A') AS prediction_type,
    collected_at
FROM feed_objects
WHERE mode = 'bus' AND (item ->> 'stpid') IN (SELECT place_id FROM tracked_stops WHERE mode = 'bus')
