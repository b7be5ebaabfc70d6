-- uses: headway_stats
SELECT mode, upper(mode[1]) || mode[2:] AS mode_label, row_number() OVER (ORDER BY mode) AS mode_position
FROM headway_stats
GROUP BY mode
