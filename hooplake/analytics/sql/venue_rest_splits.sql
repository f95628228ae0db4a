-- uses: team_games
SELECT
    season_id, team_id, venue,
    CASE WHEN gap IS NULL THEN 'first' WHEN gap <= 1 THEN 'short' WHEN gap <= 3 THEN 'normal' ELSE 'long' END AS rest,
    count(*) AS games, count(*) FILTER (margin > 0) AS wins, sum(margin) / count(*) AS avg_margin
FROM (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY season_id, team_id ORDER BY game_date, game_id) AS gap
    FROM team_games
)
GROUP BY ALL
