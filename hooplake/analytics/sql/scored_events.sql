SELECT DISTINCT
    gameid, actionnumber, actionid, try_cast(scorehome AS BIGINT) AS home, try_cast(scoreaway AS BIGINT) AS away
FROM play_feed
WHERE regexp_full_match(scorehome, '[0-9]{1,4}') AND regexp_full_match(scoreaway, '[0-9]{1,4}')
    AND regexp_matches(scorehome || scoreaway, '[1-9]')
