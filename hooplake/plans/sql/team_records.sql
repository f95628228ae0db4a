-- uses: stg_gamelogs
SELECT
    season_id, season_type, team_name, team_abbreviation,
    count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses
FROM stg_gamelogs
GROUP BY ALL
