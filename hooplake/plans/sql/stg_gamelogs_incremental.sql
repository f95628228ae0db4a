-- uses: stg_gamelogs, staged_fetches, labelled_gamelogs
WITH fresh AS (
    SELECT s.* EXCLUDE (fetched_at)
    FROM staged_fetches s
    JOIN (SELECT game_day, max(fetched_at) AS latest FROM labelled_gamelogs GROUP BY ALL) d
        ON d.game_day = s.game_date AND d.latest = s.fetched_at
    WHERE s.game_date >= (SELECT coalesce(max(game_date), DATE '1900-01-01') FROM stg_gamelogs)
)
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stg_gamelogs s ANTI JOIN fresh USING (season_id, season_type, game_date)
