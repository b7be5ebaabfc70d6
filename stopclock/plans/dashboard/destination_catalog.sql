-- uses: stop_catalog
SELECT DISTINCT mode, route, destination, destination_position FROM stop_catalog
