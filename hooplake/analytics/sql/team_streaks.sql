-- uses: stg_gamelogs
SELECT
    season_id, season_type, team_id, row_number() OVER team AS streak_no, wl,
    count(*) AS games, min(game_date) AS start_date, max(game_date) AS end_date,
    CAST(lead(wl) OVER team IS NULL AS INTEGER) AS is_latest
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY season_id, season_type, team_id ORDER BY game_date, game_id) AS place,
        row_number() OVER (PARTITION BY season_id, season_type, team_id, wl ORDER BY game_date, game_id) AS alike
    FROM stg_gamelogs
    WHERE wl IN ('W', 'L')
)
GROUP BY season_id, season_type, team_id, wl, place - alike
WINDOW team AS (PARTITION BY season_id, season_type, team_id ORDER BY min(place))
