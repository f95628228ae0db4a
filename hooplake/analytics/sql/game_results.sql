-- uses: stg_gamelogs
WITH box AS (
    SELECT *, coalesce(contains(matchup, ' vs. '), false) AS hosts
    FROM stg_gamelogs
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
)
SELECT
    game_id, h.season_id, season_type, game_date,
    h.team_id AS home_team_id, a.team_id AS away_team_id, h.pts AS home_pts, a.pts AS away_pts,
    CASE WHEN h.pts > a.pts THEN h.team_id WHEN h.pts < a.pts THEN a.team_id END AS winner_team_id,
    CAST(h.hosts = a.hosts AS INTEGER) AS is_neutral
FROM box h
JOIN box a USING (game_id, season_type, game_date)
WHERE h.pts IS NOT NULL AND a.pts IS NOT NULL AND if(h.hosts = a.hosts, h.team_id < a.team_id, h.hosts)
