-- uses: team_records
SELECT *, dense_rank() OVER (PARTITION BY season_id, season_type ORDER BY wins DESC) AS rnk FROM team_records
