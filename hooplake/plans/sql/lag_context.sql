-- uses: flagged_plays
SELECT game_id, action_number, action_id, prev_location, prev_action_type, prev_team_tricode
FROM flagged_plays
