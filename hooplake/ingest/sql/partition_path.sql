-- uses: game_index
SELECT
    concat_ws('/', 'plays', season, season_type, game_date, game_id) || '.parquet' AS object_key,
    season, season_type, game_date, game_id
FROM game_index
