-- uses: listed_data_files
SELECT object_key, CAST(modified_at AS DATE) AS run_date, run_date - 1 AS game_day FROM listed_data_files
