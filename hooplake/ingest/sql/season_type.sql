-- uses: labelled_deliveries
SELECT game_id, team_id, season_id, season_type FROM labelled_deliveries
