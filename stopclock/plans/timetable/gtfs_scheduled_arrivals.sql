SELECT trip_id, stop_id, arrival_time AS scheduled_arrival_time, departure_time AS scheduled_departure_time,
    stop_sequence, stop_name, stop_lat, stop_lon, route_id, direction_id, service_id
FROM gtfs_stop_times JOIN gtfs_stops USING (stop_id) JOIN gtfs_trips USING (trip_id)
