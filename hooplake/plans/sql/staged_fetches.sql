-- uses: labelled_gamelogs
-- The box scores of the feed (without fetched_at) and of the refetches that staging keeps, as it stages them.
SELECT
    team_id, g.season_id AS orig_season_id, game_id,
    nullif(team_abbreviation, '') AS team_abbreviation, nullif(team_name, '') AS team_name,
    nullif(matchup, '') AS matchup, nullif(wl, '') AS wl,
    min, pts, fgm, fga, fg_pct, fg3m, fg3a, ftm, fta, ft_pct, oreb, dreb, reb, ast, stl, blk, tov, pf, plus_minus,
    season AS season_id, season_type, game_day AS game_date, fetched_at
FROM labelled_gamelogs g
WHERE kind IN ('2', '4', '5') AND game_day IS NOT NULL
