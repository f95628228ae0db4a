-- uses: accepted_gamelogs
SELECT * EXCLUDE (kind, game_day) REPLACE (
    nullif(team_abbreviation, '') AS team_abbreviation,
    nullif(team_name, '') AS team_name,
    nullif(game_id, '') AS game_id,
    nullif(matchup, '') AS matchup,
    nullif(wl, '') AS wl
)
FROM accepted_gamelogs
