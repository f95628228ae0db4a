-- uses: stg_plays, staged_play_versions
SELECT * FROM stg_plays
UNION ALL
SELECT v.* EXCLUDE (is_reloaded)
FROM staged_play_versions v
ANTI JOIN stg_plays USING (game_id, action_number, action_id)
WHERE is_reloaded AND game_date >= (SELECT coalesce(max(game_date), '1900-01-01') FROM stg_plays)
