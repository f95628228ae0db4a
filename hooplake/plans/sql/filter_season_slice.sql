-- uses: fct_season_overview
SELECT * FROM fct_season_overview WHERE season_id = '2025-26' AND season_type = 'regular_season'
