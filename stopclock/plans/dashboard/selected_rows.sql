-- uses: headway_stats
-- The mart rows that each selection covers, with their figures as whole tenths times their counts.
SELECT mode, route, destination, chosen.stop_name, day_of_week, day_name, hour_of_day, collected_date,
    observation_count AS weight, max_headway_minutes AS longest,
    round(10 * avg_headway_minutes)::BIGINT * observation_count AS avg_tenths,
    round(10 * p90_headway_minutes)::BIGINT * observation_count AS p90_tenths
FROM headway_stats
JOIN (SELECT DISTINCT mode, route, destination, stop_name, stop_id FROM headway_stats) chosen
    USING (mode, route, destination, stop_id)
