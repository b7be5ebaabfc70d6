WITH in_range AS (
    SELECT *, unnest(generate_series(
        try_strptime(regexp_extract(start_date, '^[0-9]{8}$'), '%Y%m%d'),
        try_strptime(regexp_extract(end_date, '^[0-9]{8}$'), '%Y%m%d'), INTERVAL 1 DAY
    ))::DATE AS service_date
    FROM gtfs_calendar
), exceptions AS (
    SELECT *, try_strptime(regexp_extract(date, '^[0-9]{8}$'), '%Y%m%d')::DATE AS service_date
    FROM gtfs_calendar_dates
    WHERE service_id IS NOT NULL AND service_date IS NOT NULL
), running AS (
    SELECT service_id, service_date FROM in_range
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = '1'
    UNION SELECT service_id, service_date FROM exceptions WHERE exception_type = '1'
    EXCEPT SELECT service_id, service_date FROM exceptions WHERE exception_type = '2'
)
SELECT *, (SELECT count(*) FROM gtfs_trips t WHERE t.service_id = running.service_id) AS trip_count FROM running
