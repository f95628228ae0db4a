-- uses: labelled_deliveries
SELECT game_id, team_id, season_id, kind FROM labelled_deliveries
