-- uses: game_results
SELECT
    game_id, season_id, season_type, game_date, home_team_id AS team_id, away_team_id AS opponent_id,
    home_pts - away_pts AS margin, if(is_neutral = 1, 'neutral', 'home') AS venue
FROM game_results
UNION ALL
SELECT
    game_id, season_id, season_type, game_date, away_team_id, home_team_id,
    away_pts - home_pts, if(is_neutral = 1, 'neutral', 'away')
FROM game_results
