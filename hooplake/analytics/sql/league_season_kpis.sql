-- uses: team_season_metrics
SELECT
    CASE WHEN season_type IS NOT NULL THEN 'season_type' WHEN season_id IS NOT NULL THEN 'season' ELSE 'all' END
        AS level,
    season_id, season_type, count(DISTINCT team_id) AS teams, CAST(sum(games) AS BIGINT) AS team_games,
    avg(pts_per_game) AS avg_ppg, round(avg(net_rating), 6) + 0e0 AS avg_net_rating
FROM team_season_metrics
GROUP BY ROLLUP (season_id, season_type)
HAVING count(*) > 0
