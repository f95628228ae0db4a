-- uses: flagged_plays
SELECT game_id, action_number, action_id, location, team_id
FROM flagged_plays
