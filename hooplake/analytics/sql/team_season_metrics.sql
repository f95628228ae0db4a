-- uses: team_games, stg_gamelogs
SELECT
    season_id, season_type, team_id,
    count(*) AS games, count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses,
    sum(pts) / count(*) AS pts_per_game, sum(opp_pts) / count(*) AS opp_pts_per_game,
    240 * ((sum(from_play) + 0.44e0 * sum(both_fta)) / 2) / nullif(sum(min), 0) AS pace,
    100 * sum(pts - opp_pts) / nullif((sum(from_play) + 0.44e0 * sum(both_fta)) / 2, 0) AS net_rating,
    sum(pts) / nullif(2 * (sum(fga) + 0.44e0 * sum(fta)), 0) AS ts_pct
FROM (
    SELECT
        t.*, o.pts AS opp_pts, CAST(t.fta AS DOUBLE) + o.fta AS both_fta,
        (CAST(t.fga AS DOUBLE) - t.oreb + t.tov) + (CAST(o.fga AS DOUBLE) - o.oreb + o.tov) AS from_play
    FROM team_games g
    JOIN stg_gamelogs t ON t.game_id = g.game_id AND t.team_id = g.team_id
    JOIN stg_gamelogs o ON o.game_id = g.game_id AND o.team_id = g.opponent_id
    WHERE t.min IS NOT NULL AND o.min IS NOT NULL
)
WHERE from_play IS NOT NULL AND both_fta IS NOT NULL
GROUP BY ALL
