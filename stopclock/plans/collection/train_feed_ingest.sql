-- uses: feed_objects
SELECT item ->> 'rn' AS run_number, item ->> 'rt' AS route, item ->> 'stpId' AS stop_id,
    item ->> 'staId' AS station_id, item ->> 'staNm' AS station_name, item ->> 'stpDe' AS stop_desc,
    item ->> 'destSt' AS dest_station_id, item ->> 'destNm' AS dest_name, item ->> 'trDr' AS direction,
    predicted_arrival, prediction_made_at,
    (item ->> 'isDly') IS NOT DISTINCT FROM '1' AS is_delayed,
    (item ->> 'isSch') IS NOT DISTINCT FROM '1' AS is_scheduled,
    (item ->> 'isFlt') IS NOT DISTINCT FROM '1' AS is_fault,
    coalesce(try_cast(regexp_extract(item ->> 'heading', '^[+-]?\d+$') AS INTEGER), 0) AS heading,
    collected_at
FROM feed_objects
WHERE mode = 'train'
    AND (item ->> 'rt') IN ('Red', 'Brn', 'P')
    AND (item ->> 'staId') IN (SELECT place_id FROM tracked_stops WHERE mode = 'train')
