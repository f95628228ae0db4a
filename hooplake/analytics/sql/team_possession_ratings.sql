-- uses: flagged_plays
WITH sides AS (
    SELECT game_id, season_id, season_type, team_id, sum(is_possession_end) AS ended, sum(points) AS scored
    FROM flagged_plays
    WHERE team_id <> 0
    GROUP BY ALL
), totals AS (
    SELECT
        season_id, season_type, team_id, count(*) AS games,
        CAST(sum(ended) AS BIGINT) AS possessions, CAST(sum(scored) AS BIGINT) AS points,
        CAST(sum(game_ended - ended) AS BIGINT) AS opp_possessions,
        CAST(sum(game_scored - scored) AS BIGINT) AS opp_points
    FROM sides
    JOIN (SELECT game_id, sum(ended) AS game_ended, sum(scored) AS game_scored FROM sides GROUP BY ALL)
        USING (game_id)
    GROUP BY ALL
)
SELECT
    *,
    100 * points / nullif(possessions, 0) AS off_rating,
    100 * opp_points / nullif(opp_possessions, 0) AS def_rating,
    off_rating - def_rating AS net_rating,
    possessions / games AS possessions_per_game
FROM totals
