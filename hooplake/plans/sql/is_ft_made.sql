-- uses: flagged_plays
SELECT game_id, action_number, action_id, is_ft_made
FROM flagged_plays
