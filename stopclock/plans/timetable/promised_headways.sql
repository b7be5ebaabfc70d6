-- uses: dated_timetable
SELECT *, date_diff(
    'minute', lag(scheduled_at) OVER (PARTITION BY route_id, stop_id, direction_id ORDER BY scheduled_at), scheduled_at
) AS h
FROM dated_timetable
QUALIFY h BETWEEN 1 AND 120
