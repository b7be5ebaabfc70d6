-- uses: arrivals
WITH daily AS (
    SELECT mode, route, predicted_arrival::DATE AS arrival_date, count(*) AS arrivals,
        count(*) FILTER (NOT is_delayed) AS on_time_count
    FROM arrivals
    GROUP BY ALL
)
SELECT *, 100 * on_time_count / arrivals AS pct_on_time,
    (sum(arrivals) OVER seven_days)::BIGINT AS rolling_arrivals,
    100 * sum(on_time_count) OVER seven_days / rolling_arrivals AS rolling_pct_on_time
FROM daily
WINDOW seven_days AS (PARTITION BY mode, route ORDER BY arrival_date RANGE INTERVAL 6 DAYS PRECEDING)
