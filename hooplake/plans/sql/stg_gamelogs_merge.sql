-- uses: staged_fetches
SELECT * FROM staged_fetches
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC NULLS LAST) = 1
