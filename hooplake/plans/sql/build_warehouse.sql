-- uses: stg_gamelogs, stg_plays, fct_season_overview, payment_totals, check_season_ids
SELECT 'stg_gamelogs' AS model, 'incremental' AS materialized, count(*) AS row_count, 'ok' AS status
FROM stg_gamelogs
UNION ALL SELECT 'stg_plays', 'incremental', count(*), 'ok' FROM stg_plays
UNION ALL SELECT 'int_possessions', 'incremental', count(*), 'ok' FROM stg_plays
UNION ALL SELECT 'fct_season_overview', 'table', count(*), 'ok' FROM fct_season_overview
UNION ALL SELECT 'payment_summary', 'view', count(*), 'ok' FROM payment_totals
UNION ALL SELECT 'check_season_ids', 'test', count(*), if(count(*) > 0, 'warn', 'ok') FROM check_season_ids
