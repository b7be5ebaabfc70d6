-- uses: raw_rows
SELECT mode, make_timestamp((slot + 1) * 600000000) AS gap_start, make_timestamp(next_slot * 600000000) AS gap_end,
    next_slot - slot - 1 AS missed_polls, places_before
FROM (
    SELECT mode, slot, count(DISTINCT place_id) AS places_before,
        lead(slot) OVER (PARTITION BY mode ORDER BY slot) AS next_slot
    FROM raw_rows
    GROUP BY mode, slot
)
WHERE next_slot > slot + 1
