-- uses: flagged_plays
SELECT game_id, action_number, action_id, home_team_id, away_team_id
FROM flagged_plays
