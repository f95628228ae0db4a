-- uses: labelled_deliveries
SELECT game_id, team_id, game_date, game_day, CAST(game_day AS VARCHAR) AS folder FROM labelled_deliveries
