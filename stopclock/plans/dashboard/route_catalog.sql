-- uses: headway_stats
SELECT mode, upper(mode[1]) || mode[2:] AS mode_label, dense_rank() OVER (ORDER BY mode) AS mode_position,
    route, route_label, row_number() OVER (
        PARTITION BY mode
        ORDER BY try_cast(regexp_extract(route_label, '^[0-9]+$') AS HUGEINT), route_label, route
    ) AS route_position
FROM (
    SELECT DISTINCT mode, route, CASE route WHEN 'Brn' THEN 'Brown' WHEN 'P' THEN 'Purple' ELSE route END AS route_label
    FROM headway_stats
    WHERE route IS NOT NULL
)
