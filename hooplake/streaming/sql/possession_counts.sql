-- uses: flagged_plays
SELECT
    game_id,
    count(*) AS events,
    count(*) FILTER (is_possession_end = 1) AS possessions,
    count(*) FILTER (is_possession_end = 1 AND location = 'h') AS home_possessions,
    count(*) FILTER (is_possession_end = 1 AND location = 'v') AS away_possessions,
    count(*) FILTER (is_possession_end = 1 AND is_clutch = 1) AS clutch_possessions
FROM flagged_plays
GROUP BY ALL
