-- uses: side_points
SELECT
    gameid, row_number() OVER (PARTITION BY gameid ORDER BY min(place)) AS run_no, location,
    CAST(sum(scored) AS BIGINT) AS points, count(*) AS scores, min(actionnumber) AS start_actionnumber,
    first(period ORDER BY place) AS start_period, max(actionnumber) AS end_actionnumber
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY gameid ORDER BY actionnumber, actionid) AS place,
        row_number() OVER (PARTITION BY gameid, location ORDER BY actionnumber, actionid) AS alike
    FROM side_points
    WHERE scored > 0
)
GROUP BY gameid, location, place - alike
HAVING sum(scored) >= 8
