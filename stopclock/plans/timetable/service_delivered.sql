-- uses: arrivals, all_calls
WITH seen AS (
    SELECT mode, route, stop_id, predicted_arrival::DATE AS arrival_date, count(*) AS observed
    FROM arrivals
    WHERE route IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
), every_date AS (
    SELECT mode, route, stop_id,
        unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM seen
    GROUP BY mode, route, stop_id
), promised AS (
    SELECT route_id AS route, stop_id, scheduled_at::DATE AS arrival_date, count(*) AS calls
    FROM all_calls
    GROUP BY ALL
)
SELECT mode, route, stop_id, arrival_date, coalesce(observed, 0) AS observed_arrivals,
    coalesce(calls, 0) AS scheduled_calls, 100 * observed_arrivals / calls AS pct_delivered
FROM every_date
LEFT JOIN seen USING (mode, route, stop_id, arrival_date) LEFT JOIN promised USING (route, stop_id, arrival_date)
