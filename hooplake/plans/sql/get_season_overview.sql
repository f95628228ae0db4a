-- uses: fct_season_overview
SELECT *, row_number() OVER (ORDER BY rnk, team_name NULLS LAST, team_abbreviation NULLS LAST) AS position
FROM fct_season_overview
WHERE season_id = '2025-26' AND season_type = 'regular_season'
