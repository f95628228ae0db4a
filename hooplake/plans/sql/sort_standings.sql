-- uses: fct_season_overview
SELECT *, row_number() OVER (
    ORDER BY season_id, rnk, season_type, team_name NULLS LAST, team_abbreviation NULLS LAST) AS position
FROM fct_season_overview
