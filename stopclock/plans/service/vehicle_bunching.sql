-- uses: arrival_gaps
SELECT mode, route, stop_id, destination, previous_vehicle AS leader, vehicle AS follower, predicted_arrival,
    gap_minutes, median(if(gap_minutes BETWEEN 1 AND 120, gap_minutes, NULL)) OVER (
        PARTITION BY mode, route, stop_id, destination
    ) AS median_headway_minutes
FROM arrival_gaps
QUALIFY 4 * gap_minutes < median_headway_minutes
