-- uses: flagged_plays
SELECT
    game_id, action_number, home_team_id, away_team_id, team_id, team_tricode, location, action_type, description,
    is_home_team, is_clutch, is_possession_end
FROM flagged_plays
