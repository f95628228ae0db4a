-- uses: stg_gamelogs
SELECT coalesce(max(game_date), DATE '1900-01-01') AS mark FROM stg_gamelogs
