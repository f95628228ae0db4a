-- uses: plays_with_points
SELECT
    *,
    makes / attempts AS fg_pct,
    sum(makes) OVER cell / sum(attempts) OVER cell AS league_fg_pct,
    attempts / sum(attempts) OVER (PARTITION BY season_id, team_id) AS attempt_share
FROM (
    SELECT
        season_id, team_id,
        xlegacy // 50 - if(xlegacy % 50 < 0, 1, 0) AS cell_x, ylegacy // 50 - if(ylegacy % 50 < 0, 1, 0) AS cell_y,
        count(*) AS attempts, count(*) FILTER (action_type = 'Made Shot') AS makes
    FROM plays_with_points
    WHERE is_shot AND team_id <> 0 AND xlegacy IS NOT NULL AND ylegacy IS NOT NULL
    GROUP BY ALL
)
WINDOW cell AS (PARTITION BY season_id, cell_x, cell_y)
