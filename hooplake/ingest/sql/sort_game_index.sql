-- uses: distinct_games
SELECT *, row_number() OVER (ORDER BY game_id, game_date NULLS FIRST, season_id NULLS FIRST) AS position
FROM distinct_games
