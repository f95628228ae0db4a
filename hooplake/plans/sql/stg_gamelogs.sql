-- uses: staged_fetches
SELECT * EXCLUDE (fetched_at) FROM staged_fetches WHERE fetched_at IS NULL
