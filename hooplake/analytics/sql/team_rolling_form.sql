-- uses: stg_gamelogs
SELECT
    game_id, team_id, season_id, game_date,
    count(*) OVER recent AS prior_games,
    count(*) FILTER (wl = 'W') OVER recent AS prior_wins,
    sum(pts) OVER recent / count(pts) OVER recent AS avg_pts,
    avg(plus_minus) OVER recent AS avg_plus_minus,
    CAST(game_date - max(game_date) OVER recent AS INTEGER) AS days_since_last
FROM stg_gamelogs
WINDOW recent AS (
    PARTITION BY season_id, team_id ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
