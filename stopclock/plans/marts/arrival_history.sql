-- uses: arrivals
SELECT * EXCLUDE (vehicle, recency, visit_start) FROM arrivals
