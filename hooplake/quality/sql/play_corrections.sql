-- uses: latest_refetched_plays
WITH versions AS (
    SELECT DISTINCT *, false AS is_new FROM play_feed WHERE gameid IN (SELECT gameid FROM play_refetch)
    UNION ALL
    SELECT * EXCLUDE (fetched_at), true FROM latest_refetched_plays
), cells AS (
    UNPIVOT (
        SELECT gameid, actionnumber, actionid, is_new,
            coalesce('=' || COLUMNS(* EXCLUDE (gameid, actionnumber, actionid, is_new)), 'null')
        FROM versions
    ) ON COLUMNS(* EXCLUDE (gameid, actionnumber, actionid, is_new)) INTO NAME column_name VALUE cell
), differing AS (
    SELECT gameid, actionnumber, actionid, column_name,
        CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS change_type
    FROM cells
    GROUP BY gameid, actionnumber, actionid, column_name
    HAVING count(*) = count(DISTINCT cell)
)
SELECT
    gameid, actionnumber, actionid, change_type,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (change_type = 'changed') AS changed_columns,
    fetched_at
FROM differing
JOIN (SELECT DISTINCT gameid, fetched_at FROM latest_refetched_plays) USING (gameid)
GROUP BY ALL
