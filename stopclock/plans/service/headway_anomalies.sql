-- uses: headways
SELECT mode, route, stop_id, destination, predicted_arrival, headway_minutes,
    median(headway_minutes) OVER peers AS median_minutes, mad(headway_minutes::DOUBLE) OVER peers AS mad_minutes,
    (headway_minutes - median_minutes) / greatest(mad_minutes, 2) AS score
FROM headways
WINDOW peers AS (PARTITION BY mode, route, stop_id, destination, hour_of_day, day_of_week IN (0, 6))
QUALIFY count(*) OVER peers >= 10 AND score > 5
