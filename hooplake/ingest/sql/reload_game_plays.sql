-- uses: landed_plays, latest_refetched_plays, game_index
SELECT * FROM landed_plays WHERE gameid NOT IN (SELECT gameid FROM play_refetch)
UNION ALL
SELECT p.* EXCLUDE (fetched_at), g.season, g.season_type, g.game_date
FROM latest_refetched_plays p
JOIN game_index g ON g.game_id = p.gameid
