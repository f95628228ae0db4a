-- uses: flagged_plays
-- Each event is joined to the first possession-ending event at or after it.
SELECT
    c.game_id, c.possession_no, c.team_id, c.location, c.quarter, c.is_clutch,
    min(e.action_number) AS start_action_number, c.action_number AS end_action_number, c.action_type AS end_type,
    count(*) AS events, CAST(sum(if(e.location = c.location, e.points, 0)) AS BIGINT) AS points,
    c.season_id, max(e.is_oreb) = 1 AS has_second_chance
FROM flagged_plays e
ASOF JOIN (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY place) AS possession_no
    FROM flagged_plays
    WHERE is_possession_end = 1
) c ON c.game_id = e.game_id AND e.place <= c.place
GROUP BY ALL
