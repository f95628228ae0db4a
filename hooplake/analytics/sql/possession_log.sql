-- uses: folded_possessions
SELECT * EXCLUDE (season_id, has_second_chance) FROM folded_possessions
