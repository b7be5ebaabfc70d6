-- uses: headways
WITH candidates AS (
    SELECT mode, route, stop_id, destination, count(*) AS observation_count,
        round(quantile_cont(10 * headway_minutes, 0.9)) / 10 AS p90_headway_minutes
    FROM headways
    WHERE route IS NOT NULL AND stop_id IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT mode, route, row_number() OVER (
        PARTITION BY mode, route ORDER BY p90_headway_minutes DESC, observation_count DESC, stop_id, destination
    ) AS position, * EXCLUDE (mode, route)
FROM candidates
QUALIFY position <= 5
