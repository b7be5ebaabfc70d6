-- uses: parsed_stop_times, located_stops
SELECT 'unknown_trip' AS check_name, count(*) AS failing_rows FROM gtfs_stop_times ANTI JOIN gtfs_trips USING (trip_id)
UNION ALL SELECT 'unknown_stop', count(*) FROM gtfs_stop_times ANTI JOIN gtfs_stops USING (stop_id)
UNION ALL SELECT 'bad_time', count(arrival_time) - count(after_midnight) FROM parsed_stop_times
UNION ALL SELECT 'bad_sequence', count(*) - count(seq) FROM parsed_stop_times
UNION ALL SELECT 'repeated_sequence', count(*) FROM (
    FROM parsed_stop_times
    WHERE trip_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY trip_id, seq) > 1
)
UNION ALL SELECT 'time_backwards', count(*) FROM parsed_stop_times t SEMI JOIN parsed_stop_times e
    ON e.trip_id = t.trip_id AND e.seq < t.seq AND e.after_midnight > t.after_midnight
UNION ALL SELECT 'unknown_route', count(*) FROM gtfs_trips ANTI JOIN gtfs_routes USING (route_id)
UNION ALL SELECT 'unknown_service', count(*) FROM gtfs_trips
    ANTI JOIN (SELECT service_id FROM gtfs_calendar UNION SELECT service_id FROM gtfs_calendar_dates) USING (service_id)
UNION ALL SELECT 'empty_trip', count(*) FROM gtfs_trips ANTI JOIN gtfs_stop_times USING (trip_id)
UNION ALL SELECT 'bad_position', count(*) FROM gtfs_stops ANTI JOIN located_stops USING (stop_id)
