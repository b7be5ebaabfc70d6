-- uses: screened_rows
SELECT mode, collected_at::DATE AS collected_date, outcome, count(*) AS row_count FROM screened_rows GROUP BY ALL
