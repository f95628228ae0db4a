-- uses: flagged_plays
SELECT game_id, action_number, action_id, is_next_action_oreb, next_action_type, next_location
FROM flagged_plays
