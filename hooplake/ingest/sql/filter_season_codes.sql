SELECT * FROM gamelog_feed WHERE regexp_matches(CAST(season_id AS VARCHAR), '^[2456]')
