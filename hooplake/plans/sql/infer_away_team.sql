-- uses: game_sides
SELECT game_id, away_team_id FROM game_sides
