-- uses: listed_data_files
SELECT
    season,
    CAST(max(game_date) AS DATE) AS last_date,
    CAST(max(game_date) AS DATE) + 1 AS next_date,
    CAST(season = '2025-26' AS INTEGER) AS is_current
FROM (SELECT season, game_date FROM listed_data_files UNION ALL SELECT '2025-26', NULL)
GROUP BY season
