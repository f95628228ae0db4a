-- uses: side_points
SELECT
    gameid, location,
    CAST(sum(if(period = 1, scored, 0)) AS BIGINT) AS q1,
    CAST(sum(if(period = 2, scored, 0)) AS BIGINT) AS q2,
    CAST(sum(if(period = 3, scored, 0)) AS BIGINT) AS q3,
    CAST(sum(if(period = 4, scored, 0)) AS BIGINT) AS q4,
    CAST(sum(if(period >= 5, scored, 0)) AS BIGINT) AS overtime,
    CAST(sum(if(period >= 1, 0, scored)) AS BIGINT) AS unplaced,
    CAST(sum(scored) AS BIGINT) AS total
FROM side_points
GROUP BY ALL
