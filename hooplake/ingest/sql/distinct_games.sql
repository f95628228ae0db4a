SELECT DISTINCT season_id, game_id, game_date FROM gamelog_feed
