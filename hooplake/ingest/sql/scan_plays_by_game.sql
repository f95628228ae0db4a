SELECT * FROM play_feed WHERE gameid IN (SELECT game_id FROM gamelog_feed)
