-- uses: parsed_stop_times, service_dates
SELECT DISTINCT service_date, trip_id, seq AS stop_sequence, stop_id,
    service_date + to_seconds(after_midnight) AS scheduled_at, route_id, direction_id
FROM parsed_stop_times
JOIN gtfs_trips USING (trip_id) JOIN gtfs_stops USING (stop_id) JOIN service_dates USING (service_id)
WHERE seq IS NOT NULL AND after_midnight IS NOT NULL
