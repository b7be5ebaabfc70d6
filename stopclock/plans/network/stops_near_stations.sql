-- uses: walkable_pairs
SELECT from_id AS station_id, to_id AS stop_id, street.stop_name, distance_miles
FROM walkable_pairs
JOIN gtfs_stops station ON station.stop_id = from_id JOIN gtfs_stops street ON street.stop_id = to_id
WHERE station.location_type = '1' AND coalesce(street.location_type, '0') = '0' AND street.parent_station IS NULL
