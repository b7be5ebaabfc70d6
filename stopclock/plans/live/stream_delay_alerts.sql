-- uses: snapshots
SELECT mode, route, period_start, period_start + INTERVAL 30 MINUTES AS period_end, count(*) AS snapshot_count,
    count(*) FILTER (is_delayed) AS delayed_count, count(DISTINCT vehicle) FILTER (is_delayed) AS delayed_vehicles
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, collected_at) - to_minutes(unnest([0, 10, 20])) AS period_start
    FROM snapshots
    WHERE route IS NOT NULL AND collected_at IS NOT NULL
)
GROUP BY ALL
HAVING delayed_vehicles >= 2 AND 4 * delayed_count >= snapshot_count
