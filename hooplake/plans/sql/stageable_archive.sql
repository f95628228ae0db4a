-- uses: scan_gamelog_csv
SELECT DISTINCT *
FROM scan_gamelog_csv
WHERE left(CAST(season_id AS VARCHAR), 1) IN ('2', '4', '5')
    AND regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(game_date AS DATE) >= DATE '0001-01-01'
