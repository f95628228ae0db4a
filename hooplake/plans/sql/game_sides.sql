-- uses: flagged_plays
SELECT DISTINCT game_id, home_team_id, away_team_id FROM flagged_plays
