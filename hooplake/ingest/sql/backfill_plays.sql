-- uses: accepted_gamelogs
SELECT
    gameid, season, season_type, game_date,
    count(*) AS events, min(actionnumber) AS first_action, max(actionnumber) AS last_action
FROM (SELECT DISTINCT gameid, actionnumber, actionid FROM play_feed) p
JOIN (
    SELECT * FROM accepted_gamelogs
    WHERE kind <> '5' AND game_date BETWEEN '2004-10-04' AND '2026-04-26'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date, season_id) = 1
) g ON g.game_id = p.gameid
GROUP BY ALL
