-- uses: arrival_gaps
SELECT mode, route, stop_id, stop_name, destination, predicted_arrival, collected_at,
    collected_at::DATE AS collected_date, hour_of_day, day_of_week, day_name, gap_minutes AS headway_minutes
FROM arrival_gaps
WHERE gap_minutes BETWEEN 1 AND 120
