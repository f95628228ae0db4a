-- uses: labelled_gamelogs
-- The feed's box scores with their labels, once for every time they were delivered.
SELECT l.* FROM gamelog_feed JOIN labelled_gamelogs l USING (game_id, team_id) WHERE fetched_at IS NULL
