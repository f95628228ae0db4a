-- uses: last_ingested_date
SELECT season, next_date FROM last_ingested_date WHERE season = '2025-26'
