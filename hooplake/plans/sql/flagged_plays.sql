-- uses: flagged_play_versions
SELECT *, if(team_id = home_team_id, 1, 0) AS is_home_team FROM flagged_play_versions WHERE NOT is_reloaded
