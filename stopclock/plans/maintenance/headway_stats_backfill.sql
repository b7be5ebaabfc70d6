-- uses: headway_stats_incremental, headway_stats
FROM headway_stats WHERE collected_date BETWEEN '2024-02-26' AND '2024-03-03'
UNION ALL
FROM headway_stats_incremental WHERE collected_date NOT BETWEEN '2024-02-26' AND '2024-03-03'
