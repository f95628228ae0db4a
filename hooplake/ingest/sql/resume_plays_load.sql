-- uses: landed_plays
SELECT
    gameid, season, season_type, game_date,
    count(*) AS events,
    CASE WHEN game_date <= '2025-12-25' THEN 1 ELSE 2 END AS load_run,
    CASE WHEN game_date <= '2025-12-25' THEN '2024-09-30' ELSE (
        SELECT coalesce(CAST(CAST(max(game_date) AS DATE) + 1 AS VARCHAR), '2025-10-01')
        FROM landed_plays
        WHERE game_date BETWEEN '2025-10-01' AND '2025-12-25'
    ) END AS loaded_from
FROM landed_plays
WHERE game_date BETWEEN '2024-09-30' AND '2026-03-31'
GROUP BY gameid, season, season_type, game_date
