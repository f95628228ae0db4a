-- uses: listed_data_files
SELECT
    season, season_type, game_date,
    'plays/' || season || '/' || season_type || '/' || game_date || '/' AS folder,
    count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(modified_at) AS last_modified
FROM listed_data_files
GROUP BY ALL
