-- uses: staged_play_versions
SELECT * EXCLUDE (is_reloaded) FROM staged_play_versions WHERE NOT is_reloaded
