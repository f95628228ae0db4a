-- uses: stg_plays
SELECT game_id, action_number, action_id, team_id, score_home FROM stg_plays WHERE score_home NOT IN ('', '0')
