-- uses: flagged_plays
SELECT game_id, action_number, action_id, is_oreb
FROM flagged_plays
