-- uses: accepted_gamelogs
SELECT game_id, season_id AS orig_season_id, game_date, season, season_type
FROM accepted_gamelogs
WHERE kind <> '5' AND game_day - DATE '2025-04-14' IN (0, 1, 2, 3, 4, 5, 6)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date, season_id) = 1
