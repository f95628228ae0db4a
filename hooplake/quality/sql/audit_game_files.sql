-- uses: game_index, listed_data_files
SELECT
    game_id,
    CASE
        WHEN expected_key IS NULL THEN 'unknown'
        WHEN found IS NULL THEN 'missing'
        WHEN list_contains(found, expected_key) THEN 'doubled'
        ELSE 'misfiled' END AS problem,
    expected_key,
    coalesce(len(found), 0) AS files,
    list_min([each_key FOR each_key IN found IF each_key IS DISTINCT FROM expected_key]) AS stray_key
FROM (
    SELECT game_id, concat_ws('/', 'plays', season, season_type, game_date, game_id) || '.parquet' AS expected_key
    FROM game_index
)
FULL JOIN (SELECT game_id, list(object_key) AS found FROM listed_data_files GROUP BY ALL) USING (game_id)
WHERE found IS DISTINCT FROM [expected_key]
