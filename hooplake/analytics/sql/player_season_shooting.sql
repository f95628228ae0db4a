-- uses: plays_with_points
WITH shots AS (
    SELECT
        *,
        action_type = 'Made Shot' AS made,
        (shot_distance >= 36 AND minutes_left = 0 AND seconds_left < 3) IS TRUE AS heave,
        made OR NOT heave OR season_id < '2025-26' AS attempt
    FROM plays_with_points
    WHERE is_shot AND player_id <> 0
)
SELECT *, fgm / nullif(fga, 0) AS fg_pct, (fgm + 0.5e0 * fg3m) / nullif(fga, 0) AS efg_pct
FROM (
    SELECT
        season_id, season_type, player_id, count(*) FILTER (heave) AS heaves,
        count(*) FILTER (attempt) AS fga, count(*) FILTER (made) AS fgm,
        count(*) FILTER (attempt AND shot_value = 3) AS fg3a, count(*) FILTER (made AND shot_value = 3) AS fg3m
    FROM shots
    GROUP BY ALL
)
