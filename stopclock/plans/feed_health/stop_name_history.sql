-- uses: raw_rows
WITH daily AS (
    SELECT mode, stop_id, seen_on, first(stop_name ORDER BY votes DESC, stop_name) AS stop_name
    FROM (
        SELECT mode, stop_id, collected_at::DATE AS seen_on, stop_name, count(*) AS votes
        FROM raw_rows
        WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL AND collected_at IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY mode, stop_id ORDER BY seen_on)
        - row_number() OVER (PARTITION BY mode, stop_id, stop_name ORDER BY seen_on) AS stretch
    FROM daily
)
SELECT mode, stop_id, min(seen_on) AS valid_from,
    lead(min(seen_on)) OVER (PARTITION BY mode, stop_id ORDER BY min(seen_on)) AS valid_to,
    stop_name, count(*) AS days_seen
FROM stretches
GROUP BY mode, stop_id, stop_name, stretch
