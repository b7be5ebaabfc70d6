-- uses: prediction_errors
SELECT mode, route, minutes_away - minutes_away % 5 AS horizon_minutes, count(*) AS prediction_count,
    avg(error_seconds) AS mean_error_seconds, avg(abs(error_seconds)) AS mean_abs_error_seconds,
    count(*) FILTER (abs(error_seconds) <= 120) AS within_two_minutes
FROM prediction_errors
GROUP BY ALL
