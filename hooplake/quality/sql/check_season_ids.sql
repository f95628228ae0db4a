SELECT season_id FROM gamelog_feed WHERE NOT regexp_matches(CAST(season_id AS VARCHAR), '^[1-6]')
