SELECT DISTINCT
    gameid, actionnumber, actionid, location, period,
    CASE actiontype
        WHEN 'Made Shot' THEN coalesce(shotvalue, 0)
        WHEN 'Free Throw' THEN if(contains(description, 'MISS'), 0, 1)
        ELSE 0 END AS scored
FROM play_feed
WHERE location IN ('h', 'v')
