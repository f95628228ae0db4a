-- uses: flagged_play_versions, stg_plays
SELECT
    game_id, action_number, home_team_id, away_team_id, team_id, team_tricode, location, action_type, description,
    if(team_id = home_team_id, 1, 0) AS is_home_team, is_clutch, is_possession_end,
    action_id, season_id, season_type, game_date
FROM flagged_play_versions
WHERE is_reloaded = (game_date >= (SELECT coalesce(max(game_date), '1900-01-01') FROM stg_plays))
