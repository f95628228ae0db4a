WITH credited AS (
    SELECT DISTINCT * FROM play_feed WHERE teamid <> 0 AND personid <> 0
), assisted AS (
    SELECT s.gameid, s.actionnumber, s.actionid, s.teamid, s.personid AS scorer_id, s.shotvalue,
        min(r.personid) AS passer_id
    FROM credited s
    JOIN (SELECT DISTINCT gameid, teamid, personid, playername FROM credited WHERE playername <> '') r
        ON r.gameid = s.gameid AND r.teamid = s.teamid AND r.personid <> s.personid
        AND r.playername = regexp_extract(s.description, '\(([^()]+) [0-9]+ AST\)\z', 1)
    WHERE s.actiontype = 'Made Shot'
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT
    teamid, passer_id, scorer_id, count(*) AS assists,
    CAST(sum(coalesce(shotvalue, 0)) AS BIGINT) AS points, count(DISTINCT gameid) AS games
FROM assisted
GROUP BY ALL
