-- Distinct box scores of the feed (without fetched_at) and of the refetches, with their folder labels.
SELECT
    * EXCLUDE (first_year),
    first_year || '-' || lpad(CAST((first_year + 1) % 100 AS VARCHAR), 2, '0') AS season,
    CASE WHEN kind IN ('2', '6') THEN 'regular_season' WHEN kind IN ('4', '5') THEN 'post_season' END AS season_type
FROM (
    SELECT
        *,
        left(CAST(season_id AS VARCHAR), 1) AS kind,
        CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND game_date >= '0001'
            THEN try_cast(game_date AS DATE) END AS game_day,
        year(game_day) - CASE WHEN month(game_day) < 10 THEN 1 ELSE 0 END AS first_year
    FROM (SELECT DISTINCT * FROM gamelog_feed UNION ALL BY NAME SELECT DISTINCT * FROM gamelog_refetch)
)
