-- uses: mart_sizes, quality_checks
SELECT *, if(published, stored_rows, 0) AS exported_rows
FROM (
    SELECT count(*) FILTER (NOT passed) AS failed_checks, sum(failing_rows)::BIGINT AS failing_rows,
        bool_and(passed) AS published,
        (SELECT sum(row_count)::BIGINT FROM mart_sizes WHERE is_served) AS stored_rows
    FROM quality_checks
)
