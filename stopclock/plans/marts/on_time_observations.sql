-- uses: snapshots
SELECT mode, vehicle, stop_id, predicted_arrival, route, is_delayed, hour_of_day, day_of_week, day_name, collected_at
FROM snapshots
QUALIFY 1 = row_number() OVER (
    PARTITION BY mode, vehicle, stop_id, predicted_arrival::DATE, if(mode = 'bus', predicted_arrival, NULL)
    ORDER BY collected_at DESC, prediction_made_at DESC, predicted_arrival DESC, route, is_delayed
)
