-- uses: landed_gamelogs
SELECT
    season, season_type, game_date,
    count(*) AS team_rows, count(DISTINCT game_id) AS games, CAST(sum(pts) AS BIGINT) AS pts
FROM landed_gamelogs
WHERE game_date BETWEEN '2004-09-30' AND '2026-04-29'
GROUP BY ALL
