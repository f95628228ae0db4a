-- uses: flagged_plays
SELECT game_id, action_number, action_id, quarter, minutes_left, is_clutch
FROM flagged_plays
