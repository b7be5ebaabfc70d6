-- uses: located_stops
-- Ordered pairs of stops at most half a mile apart, which is less than 0.01 degrees of latitude.
SELECT a.stop_id AS from_id, b.stop_id AS to_id, 2 * 3958.8::DOUBLE * asin(sqrt(least(1,
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
))) AS distance_miles
FROM located_stops a JOIN located_stops b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
WHERE distance_miles <= 0.5
