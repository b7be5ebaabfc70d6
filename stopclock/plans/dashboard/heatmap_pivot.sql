-- uses: headway_heatmap
FROM (
    SELECT mode, route, destination, stop_name,
        unnest(['avg_headway_minutes', 'p90_headway_minutes', 'max_headway_minutes', 'observation_count']) AS metric,
        day_name,
        dense_rank() OVER (
            PARTITION BY mode, route, destination, stop_name ORDER BY day_of_week = 0, day_of_week
        ) AS day_position,
        printf('h%02d', hour_of_day) AS hour_column,
        unnest([avg_headway_minutes, p90_headway_minutes, max_headway_minutes, observation_count]) AS figure
    FROM headway_heatmap
) PIVOT (max(figure) FOR hour_column IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
))
