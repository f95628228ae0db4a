-- uses: labelled_gamelogs, accepted_gamelogs
WITH latest AS (
    SELECT * EXCLUDE (fetched_at)
    FROM labelled_gamelogs
    WHERE game_day IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_date) AND season_type IS NOT NULL
)
SELECT * EXCLUDE (kind, game_day) REPLACE (
    nullif(team_abbreviation, '') AS team_abbreviation,
    nullif(team_name, '') AS team_name,
    nullif(game_id, '') AS game_id,
    nullif(matchup, '') AS matchup,
    nullif(wl, '') AS wl
)
FROM (
    SELECT * FROM latest
    UNION ALL
    SELECT * FROM accepted_gamelogs WHERE game_date NOT IN (SELECT game_date FROM latest)
)
