-- uses: parsed_stop_times, stop_complexes
SELECT DISTINCT trip_id, seq, stop_id, complex_id
FROM parsed_stop_times JOIN gtfs_trips USING (trip_id) JOIN stop_complexes USING (stop_id)
WHERE seq IS NOT NULL
