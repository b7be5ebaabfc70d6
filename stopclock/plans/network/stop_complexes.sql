-- uses: walkable_pairs
WITH RECURSIVE platforms AS (
    SELECT stop_id, parent_station FROM gtfs_stops WHERE parent_station IN (SELECT stop_id FROM gtfs_stops)
), links AS (
    SELECT from_id, to_id FROM walkable_pairs WHERE distance_miles <= 0.15
    UNION SELECT stop_id, parent_station FROM platforms
    UNION SELECT parent_station, stop_id FROM platforms
), connected AS (
    SELECT stop_id, stop_id AS reached FROM gtfs_stops
    UNION
    SELECT stop_id, to_id FROM connected JOIN links ON from_id = reached
)
SELECT stop_id, min(reached) AS complex_id, count(*) AS complex_size FROM connected GROUP BY stop_id
