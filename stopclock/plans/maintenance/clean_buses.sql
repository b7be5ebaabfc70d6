FROM raw_bus_predictions WHERE route IS NOT NULL AND stop_id IS NOT NULL
