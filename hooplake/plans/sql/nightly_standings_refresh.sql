-- uses: stg_gamelogs
WITH as_of AS (
    SELECT
        last_day,
        dense_rank() OVER (
            PARTITION BY last_day, season_id, season_type ORDER BY count(*) FILTER (wl = 'W') DESC) AS rnk,
        team_name, team_abbreviation, season_id, season_type,
        count(*) FILTER (wl = 'W') || '-' || count(*) FILTER (wl = 'L') AS wl_record
    FROM (SELECT *, unnest([DATE '2025-12-24', DATE '2025-12-25']) AS last_day FROM stg_gamelogs)
    WHERE game_date <= last_day
    GROUP BY last_day, season_id, season_type, team_name, team_abbreviation
)
SELECT n.* EXCLUDE (last_day), p.rnk AS prev_rnk, p.wl_record AS prev_wl_record
FROM as_of n
LEFT JOIN as_of p
    ON p.last_day = DATE '2025-12-24' AND p.season_id = n.season_id AND p.season_type = n.season_type
    AND p.team_name IS NOT DISTINCT FROM n.team_name
    AND p.team_abbreviation IS NOT DISTINCT FROM n.team_abbreviation
WHERE n.last_day = DATE '2025-12-25'
