-- uses: accepted_gamelogs
SELECT DISTINCT p.*, g.season, g.season_type, g.game_date
FROM play_feed p
JOIN (
    SELECT * FROM accepted_gamelogs
    WHERE kind <> '5' AND game_date BETWEEN '2025-04-14' AND '2025-04-20'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date, season_id) = 1
) g ON g.game_id = p.gameid
