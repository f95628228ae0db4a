SELECT *, count(fetched_at) OVER (PARTITION BY game_id, team_id) AS refetches
FROM (SELECT * FROM gamelog_feed UNION BY NAME SELECT * FROM gamelog_refetch)
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC NULLS LAST) = 1
