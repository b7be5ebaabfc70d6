-- uses: selected_rows
WITH hub AS (
    FROM selected_rows
    WHERE mode = 'bus' AND route = '17' AND destination = 'Northbound' AND stop_name = 'Grand Interchange'
        AND day_of_week BETWEEN 1 AND 5 AND collected_date >= '2024-02-11'
), cells AS (
    SELECT 'heatmap' AS panel, day_of_week, hour_of_day, NULL::DATE AS collected_date, sum(weight) AS n,
        round(sum(avg_tenths) / sum(weight)) AS mean, round(sum(p90_tenths) / sum(weight)) AS p90,
        max(longest) AS longest
    FROM hub
    GROUP BY day_of_week, hour_of_day
), panels AS (
    FROM cells
    UNION ALL
    SELECT 'summary', NULL, NULL, NULL, coalesce(sum(n), 0),
        round_even(sum(mean * n) / sum(n), 0), round_even(sum(p90 * n) / sum(n), 0), max(longest)
    FROM cells
    UNION ALL
    SELECT 'trend', NULL, NULL, collected_date, sum(weight),
        round(sum(avg_tenths) / sum(weight)), round(sum(p90_tenths) / sum(weight)), max(longest)
    FROM hub
    WHERE hour_of_day BETWEEN 6 AND 18
    GROUP BY collected_date
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY day_of_week, hour_of_day, collected_date) AS position,
    day_of_week, hour_of_day, collected_date, n::BIGINT AS observation_count,
    mean / 10 AS avg_headway_minutes, p90 / 10 AS p90_headway_minutes, longest AS max_headway_minutes
FROM panels
