-- uses: plays_with_points
SELECT *, pts / nullif(2 * (fga + 0.44e0 * fta), 0) AS ts_pct
FROM (
    SELECT
        season_id, season_type, player_id, count(DISTINCT game_id) AS games, CAST(sum(points) AS BIGINT) AS pts,
        count(*) FILTER (action_type = 'Made Shot') AS fgm, count(*) FILTER (is_shot) AS fga,
        count(*) FILTER (action_type = 'Free Throw') AS fta, count(*) FILTER (action_type = 'Turnover') AS tov
    FROM plays_with_points
    WHERE quarter = 4 AND minutes_left < 5 AND player_id <> 0 AND (is_shot OR action_type IN ('Free Throw', 'Turnover'))
    GROUP BY ALL
)
