-- uses: all_calls
FROM all_calls WHERE service_date BETWEEN '2024-03-04' AND '2024-03-10'
