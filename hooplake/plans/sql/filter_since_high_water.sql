-- uses: labelled_gamelogs, default_high_water
SELECT * EXCLUDE (kind, game_day)
FROM labelled_gamelogs
WHERE fetched_at IS NOT NULL AND season_type IS NOT NULL AND game_day >= (SELECT mark FROM default_high_water)
