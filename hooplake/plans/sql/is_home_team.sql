-- uses: flagged_plays
SELECT game_id, action_number, action_id, is_home_team
FROM flagged_plays
