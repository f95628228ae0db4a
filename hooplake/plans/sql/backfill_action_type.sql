-- uses: stg_plays
SELECT game_id, action_number, action_id, action_type
FROM stg_plays
