-- uses: snapshots
-- A visit opens at a predicted time that has no other in the hour before it.
WITH marked AS (
    SELECT *, count(*) OVER (
        PARTITION BY mode, vehicle, stop_id ORDER BY epoch_us(predicted_arrival)
        RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
    ) = 0 AS opens
    FROM snapshots
)
SELECT * EXCLUDE (opens), max(predicted_arrival) FILTER (opens) OVER (
    PARTITION BY mode, vehicle, stop_id ORDER BY predicted_arrival
) AS visit_start
FROM marked
