-- uses: stg_gamelogs
SELECT max(game_date) AS mark FROM stg_gamelogs
