-- uses: scored_events
SELECT gameid, e.actionnumber, period, clock, coalesce(home, 0) AS home_score, coalesce(away, 0) AS away_score
FROM (
    SELECT * FROM play_feed
    QUALIFY row_number() OVER (PARTITION BY gameid ORDER BY actionnumber DESC, actionid DESC) = 1
) e
LEFT JOIN (
    SELECT * FROM scored_events
    QUALIFY row_number() OVER (PARTITION BY gameid ORDER BY actionnumber DESC, actionid DESC) = 1
) USING (gameid)
