-- uses: game_index
SELECT DISTINCT p.*, g.season, g.season_type, g.game_date
FROM play_feed p
JOIN game_index g ON g.game_id = p.gameid
