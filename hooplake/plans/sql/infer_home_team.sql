-- uses: game_sides
SELECT game_id, home_team_id FROM game_sides
