-- Every raw row with its time dimensions and with what staging does to it.
SELECT *, date_diff('minute', prediction_made_at, predicted_arrival) AS minutes_away,
    time_bucket(INTERVAL 1 HOUR, counted_at) AS prediction_hour, isodow(counted_at) % 7 AS day_of_week,
    hour(counted_at) AS hour_of_day, dayname(counted_at) AS day_name,
    CASE
        WHEN mode = 'train' AND is_scheduled IS NOT FALSE THEN 'scheduled'
        WHEN mode = 'train' AND is_fault IS NOT FALSE THEN 'fault'
        WHEN mode = 'bus' AND prediction_type IS DISTINCT FROM 'A' THEN 'not_arrival'
        WHEN minutes_away IS NULL THEN 'missing_time'
        WHEN minutes_away < 0 THEN 'in_past'
        WHEN minutes_away > 90 THEN 'too_far'
        WHEN mode = 'train' AND hour_of_day = 0 AND coalesce(route, 'P') = 'P' THEN 'midnight_route'
        ELSE 'kept'
    END AS outcome
FROM (
    SELECT 'train' AS mode, predicted_arrival AS counted_at, * FROM raw_train_arrivals
    UNION ALL BY NAME
    SELECT 'bus' AS mode, prediction_made_at AS counted_at, * FROM raw_bus_predictions
)
