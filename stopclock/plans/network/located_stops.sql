SELECT *, try_cast(regexp_extract(stop_lat, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lat,
    try_cast(regexp_extract(stop_lon, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lon
FROM gtfs_stops
WHERE abs(lat) <= 90 AND abs(lon) <= 180
