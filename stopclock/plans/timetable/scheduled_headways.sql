-- uses: promised_headways
SELECT route_id, stop_id, direction_id, date_trunc('hour', scheduled_at) AS arrival_hour,
    count(*) AS headway_count, avg(h) AS avg_headway_minutes, max(h) AS max_headway_minutes
FROM promised_headways
GROUP BY ALL
