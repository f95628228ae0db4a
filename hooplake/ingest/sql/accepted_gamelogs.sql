-- uses: labelled_gamelogs
SELECT * EXCLUDE (fetched_at)
FROM labelled_gamelogs
WHERE fetched_at IS NULL AND game_day IS NOT NULL AND season_type IS NOT NULL
