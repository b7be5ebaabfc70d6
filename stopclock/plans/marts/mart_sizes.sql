-- uses: arrival_history, headways, headway_stats, on_time_by_route_hour
SELECT 'arrival_history' AS model, count(*) AS row_count, true AS is_served FROM arrival_history
UNION ALL SELECT 'headways', count(*), false FROM headways
UNION ALL SELECT 'headway_stats', count(*), true FROM headway_stats
UNION ALL SELECT 'on_time_by_route_hour', count(*), true FROM on_time_by_route_hour
