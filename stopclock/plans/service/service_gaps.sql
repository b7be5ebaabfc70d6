-- uses: arrival_gaps, raw_rows
WITH gap_slots AS (
    SELECT mode, route, stop_id, destination, previous_arrival AS gap_start, predicted_arrival AS gap_end,
        gap_minutes,
        unnest(range(
            ceil(epoch(previous_arrival) / 600)::BIGINT, floor(epoch(predicted_arrival) / 600)::BIGINT
        )) AS slot
    FROM arrival_gaps
    WHERE gap_minutes > 120
)
SELECT gap_slots.* EXCLUDE (slot), count(*) AS slots, count(*) - count(active) AS silent_slots
FROM gap_slots LEFT JOIN (SELECT DISTINCT mode, slot, true AS active FROM raw_rows) USING (mode, slot)
GROUP BY ALL
