-- uses: stg_gamelogs
SELECT *, dense_rank() OVER (PARTITION BY season_id, season_type, game_date ORDER BY wins DESC) AS rnk
FROM (
    SELECT
        d.season_id, d.season_type, d.game_date, g.team_id,
        count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses
    FROM (SELECT DISTINCT season_id, season_type, game_date FROM stg_gamelogs) d
    JOIN stg_gamelogs g ON g.season_id = d.season_id AND g.season_type = d.season_type AND g.game_date <= d.game_date
    GROUP BY ALL
)
