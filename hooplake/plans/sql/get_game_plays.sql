-- uses: stg_plays
SELECT *, row_number() OVER (ORDER BY action_number, action_id) AS position
FROM stg_plays
WHERE game_id = (SELECT game_id FROM stg_plays ORDER BY game_date DESC, game_id DESC LIMIT 1)
