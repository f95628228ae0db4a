-- uses: accepted_gamelogs
SELECT DISTINCT p.*, g.season, g.season_type, g.game_date
FROM play_feed p
JOIN (
    SELECT * FROM accepted_gamelogs
    WHERE game_date = '2025-12-25'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY season_id) = 1
) g ON g.game_id = p.gameid
