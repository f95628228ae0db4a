-- uses: staged_play_versions
SELECT * EXCLUDE (is_reloaded) FROM staged_play_versions WHERE is_reloaded = (game_date >= '2024-12-01')
