SELECT * FROM gamelog_feed WHERE game_date BETWEEN '2004-10-01' AND '2026-04-30'
