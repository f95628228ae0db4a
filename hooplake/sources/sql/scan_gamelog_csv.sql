-- uses: archive_cells
SELECT
    file_path, partition_0, partition_1,
    whole['season_id'] AS season_id, whole['team_id'] AS team_id,
    words['team_abbreviation'] AS team_abbreviation, words['team_name'] AS team_name,
    words['game_id'] AS game_id, words['game_date'] AS game_date, words['matchup'] AS matchup, words['wl'] AS wl,
    whole['min'] AS min, whole['pts'] AS pts,
    whole['fgm'] AS fgm, whole['fga'] AS fga, fraction['fg_pct'] AS fg_pct,
    whole['fg3m'] AS fg3m, whole['fg3a'] AS fg3a, fraction['fg3_pct'] AS fg3_pct,
    whole['ftm'] AS ftm, whole['fta'] AS fta, fraction['ft_pct'] AS ft_pct,
    whole['oreb'] AS oreb, whole['dreb'] AS dreb, whole['reb'] AS reb, whole['ast'] AS ast,
    whole['stl'] AS stl, whole['blk'] AS blk, whole['tov'] AS tov, whole['pf'] AS pf,
    fraction['plus_minus'] AS plus_minus
FROM (
    SELECT
        file_path, partition_0, partition_1, line_no,
        map_from_entries(list((column_name, nullif(cell, '')))) AS words,
        map_from_entries(list((column_name,
            try_cast(regexp_extract(cell, '^(-?[0-9]+)(\.0+)?\z', 1) AS BIGINT)))) AS whole,
        map_from_entries(list((column_name,
            try_cast(regexp_extract(cell, '^-?[0-9]+(\.[0-9]+)?\z') AS DOUBLE)))) AS fraction
    FROM archive_cells
    GROUP BY ALL
)
