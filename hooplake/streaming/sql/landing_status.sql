-- uses: game_index
SELECT gameid, if(game_id IS NULL, 'held', 'landed') AS status, season, season_type, game_date, count(*) AS events
FROM (SELECT DISTINCT gameid, actionnumber, actionid FROM play_feed)
LEFT JOIN game_index ON game_id = gameid
GROUP BY ALL
