-- uses: stg_plays
SELECT game_id, action_number, action_id, minutes_left, seconds_left, miliseconds_left
FROM stg_plays
