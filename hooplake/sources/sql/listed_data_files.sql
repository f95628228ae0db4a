SELECT
    *,
    split_part(object_key, '/', 2) AS season,
    split_part(object_key, '/', 3) AS season_type,
    split_part(object_key, '/', 4) AS game_date,
    replace(split_part(object_key, '/', 5), '.parquet', '') AS game_id
FROM lake_objects
WHERE size_bytes > 0
    AND regexp_full_match(
        object_key, 'plays/[^/]+/(regular_season|post_season)/[0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]+\.parquet')
    AND try_cast(split_part(object_key, '/', 4) AS DATE) >= DATE '0001-01-01'
