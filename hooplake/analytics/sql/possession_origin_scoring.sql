-- uses: folded_possessions
SELECT
    season_id, team_id, origin, count(*) AS possessions, CAST(sum(p.points) AS BIGINT) AS points,
    sum(p.points) / count(*) AS points_per_possession,
    count(*) FILTER (has_second_chance) AS second_chances,
    CAST(sum(if(has_second_chance, p.points, 0)) AS BIGINT) AS second_chance_points
FROM (
    SELECT *, lag(end_type, 1, 'Start') OVER (PARTITION BY game_id ORDER BY possession_no) AS origin
    FROM folded_possessions
) p
WHERE team_id <> 0
GROUP BY ALL
