-- uses: flagged_plays
SELECT game_id, action_number, action_id, next_next_action_type, next_next_location
FROM flagged_plays
