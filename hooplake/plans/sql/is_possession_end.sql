-- uses: flagged_plays
SELECT game_id, action_number, action_id, action_type, is_possession_end
FROM flagged_plays
