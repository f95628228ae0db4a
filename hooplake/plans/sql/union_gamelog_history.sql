-- uses: stg_gamelogs, stageable_archive
SELECT *, 'feed' AS source FROM stg_gamelogs
UNION BY NAME
SELECT
    a.* EXCLUDE (file_path, partition_0, partition_1, season_id, game_date, fg3_pct),
    a.season_id AS orig_season_id, partition_0 AS season_id, partition_1 AS season_type,
    CAST(a.game_date AS DATE) AS game_date, 'archive' AS source
FROM stageable_archive a
ANTI JOIN stg_gamelogs USING (game_id, team_id)
WHERE game_id IS NOT NULL AND team_id IS NOT NULL
