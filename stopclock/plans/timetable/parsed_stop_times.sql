-- Stop times with their sequence and their seconds after midnight as numbers, null unless valid.
SELECT trip_id, stop_id, arrival_time,
    if(regexp_full_match(stop_sequence, '[0-9]{1,9}'), try_cast(stop_sequence AS BIGINT), NULL) AS seq,
    if(
        regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'),
        epoch(try_cast(arrival_time AS INTERVAL))::BIGINT, NULL
    ) AS after_midnight
FROM gtfs_stop_times
