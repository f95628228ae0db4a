-- uses: listed_data_files
SELECT
    load_day + INTERVAL 7 HOUR AS window_start,
    count(*) AS objects,
    CAST(sum(o.size_bytes) AS BIGINT) AS total_bytes,
    count(game_date) AS data_files,
    count(*) FILTER (load_day - CAST(game_date AS DATE) > 1) AS late_files,
    count(*) FILTER (o.size_bytes = 0) AS empty_objects
FROM (SELECT *, CAST(modified_at - INTERVAL 7 HOUR AS DATE) AS load_day FROM lake_objects) o
LEFT JOIN listed_data_files USING (object_key)
GROUP BY ALL
