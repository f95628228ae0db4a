-- uses: accepted_gamelogs
SELECT *, row_number() OVER (ORDER BY game_id) AS position
FROM (
    SELECT game_id, season_id AS orig_season_id, game_date, season, season_type
    FROM accepted_gamelogs
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date, season_id) = 1
)
