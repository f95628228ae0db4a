-- uses: team_records
SELECT
    dense_rank() OVER (PARTITION BY season_id, season_type ORDER BY wins DESC) AS rnk,
    team_name, team_abbreviation, season_id, season_type, wins || '-' || losses AS wl_record
FROM team_records
