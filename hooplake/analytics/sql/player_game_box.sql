-- uses: plays_with_points
SELECT
    game_id, player_id, season_id, season_type, min(nullif(team_id, 0)) AS team_id,
    CAST(sum(points) AS BIGINT) AS pts,
    count(*) FILTER (action_type = 'Made Shot') AS fgm,
    count(*) FILTER (is_shot) AS fga,
    count(*) FILTER (action_type = 'Made Shot' AND shot_value = 3) AS fg3m,
    count(*) FILTER (is_shot AND shot_value = 3) AS fg3a,
    count(*) FILTER (action_type = 'Free Throw' AND points = 1) AS ftm,
    count(*) FILTER (action_type = 'Free Throw') AS fta,
    count(*) FILTER (action_type = 'Rebound') AS reb,
    count(*) FILTER (action_type = 'Steal') AS stl,
    count(*) FILTER (action_type = 'Block') AS blk,
    count(*) FILTER (action_type = 'Turnover') AS tov,
    count(*) FILTER (action_type = 'Foul') AS pf
FROM plays_with_points
WHERE player_id <> 0
GROUP BY ALL
