-- uses: staged_fetches, stg_gamelogs, landed_plays, game_index
SELECT
    source, game_date, mark, CAST(mark - game_date AS INTEGER) AS days_behind,
    count(DISTINCT game_id) AS games, count(*) AS late_rows
FROM (
    SELECT 'gamelogs' AS source, game_date, (SELECT max(game_date) FROM stg_gamelogs) AS mark, game_id
    FROM (SELECT DISTINCT game_id, team_id, game_date FROM staged_fetches WHERE fetched_at IS NOT NULL)
    UNION ALL
    SELECT 'plays', CAST(game_date AS DATE), (SELECT CAST(max(game_date) AS DATE) FROM landed_plays), game_id
    FROM (SELECT DISTINCT gameid, actionnumber, actionid FROM play_refetch)
    JOIN game_index ON game_id = gameid
)
WHERE game_date < mark
GROUP BY ALL
