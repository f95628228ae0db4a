-- uses: stg_gamelogs
SELECT game_id, team_id, season_id, season_type, game_date FROM stg_gamelogs
