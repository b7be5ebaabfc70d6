-- uses: visit_snapshots, arrivals
SELECT s.*, a.predicted_arrival AS final_arrival, epoch(a.predicted_arrival - s.predicted_arrival) AS error_seconds
FROM visit_snapshots s JOIN arrivals a USING (mode, vehicle, stop_id, visit_start)
WHERE a.minutes_away <= 10 AND s.prediction_made_at < a.prediction_made_at AND abs(error_seconds) <= 1800
