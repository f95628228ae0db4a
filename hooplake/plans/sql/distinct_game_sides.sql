-- uses: game_sides
SELECT game_id, 'home' AS side, home_team_id AS team_id FROM game_sides WHERE home_team_id IS NOT NULL
UNION ALL
SELECT game_id, 'away', away_team_id FROM game_sides WHERE away_team_id IS NOT NULL
