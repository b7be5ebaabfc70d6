-- uses: clean_trains, clean_buses
SELECT 'as_given' AS scenario, * FROM ${gate_outcome}
UNION ALL (
    WITH raw_train_arrivals AS (FROM clean_trains), raw_bus_predictions AS (FROM clean_buses)
    SELECT 'cleaned', * FROM ${gate_outcome}
)
