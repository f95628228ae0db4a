-- uses: stageable_archive
SELECT
    dense_rank() OVER (PARTITION BY partition_0, partition_1 ORDER BY count(*) FILTER (wl = 'W') DESC) AS rnk,
    team_name, team_abbreviation, partition_0 AS season_id, partition_1 AS season_type,
    count(*) FILTER (wl = 'W') || '-' || count(*) FILTER (wl = 'L') AS wl_record
FROM stageable_archive
GROUP BY partition_0, partition_1, team_name, team_abbreviation
