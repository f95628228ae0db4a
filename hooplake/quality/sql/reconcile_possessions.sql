-- uses: stg_gamelogs, flagged_plays
SELECT *, counted - estimated AS gap
FROM (
    SELECT
        game_id, team_id,
        count(*) FILTER (is_possession_end = 1) AS counted,
        CAST(fga AS DOUBLE) - oreb + tov + 0.44e0 * fta AS estimated
    FROM stg_gamelogs
    JOIN flagged_plays USING (game_id, team_id)
    WHERE team_id <> 0
    GROUP BY ALL
)
