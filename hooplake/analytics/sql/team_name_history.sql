-- uses: stg_gamelogs
SELECT
    team_id, row_number() OVER team AS version, team_name, team_abbreviation,
    min(game_date) AS valid_from, lead(min(game_date)) OVER team AS valid_to, count(*) AS games
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS place,
        row_number() OVER (PARTITION BY team_id, team_name, team_abbreviation ORDER BY game_date, game_id) AS alike
    FROM stg_gamelogs
    WHERE team_name IS NOT NULL AND team_abbreviation IS NOT NULL
)
GROUP BY team_id, team_name, team_abbreviation, place - alike
WINDOW team AS (PARTITION BY team_id ORDER BY min(place))
