-- uses: flagged_plays
SELECT
    game_id, action_number, action_id, prev_location, prev_action_type, prev_team_tricode,
    next_action_type, next_location, next_next_action_type, next_next_location,
    is_ft_made, is_oreb, is_next_action_oreb
FROM flagged_plays
