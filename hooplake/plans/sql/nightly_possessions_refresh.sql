-- uses: flagged_plays
SELECT
    game_id, season_id, season_type, game_date,
    if(game_date > '2026-03-28', CAST(game_date AS DATE) + 1, NULL) AS loaded_on,
    count(*) AS raw_events, count(*) AS staged_events, count(*) AS flagged_events,
    count(*) FILTER (is_possession_end = 1) AS possessions,
    count(*) FILTER (is_possession_end = 1 AND is_clutch = 1) AS clutch_possessions
FROM flagged_plays
WHERE game_date <= '2026-03-31'
GROUP BY ALL
