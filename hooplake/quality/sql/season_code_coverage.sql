-- uses: labelled_gamelogs
SELECT
    *,
    if(season IS NOT NULL AND code IN ('2', '4', '5', '6'), games_with_events, 0) AS daily_play_games,
    if(season IS NOT NULL AND code IN ('2', '4', '6'), games_with_events, 0) AS weekly_play_games,
    if(season IS NOT NULL AND code IN ('2', '4', '5'), games, 0) AS staged_box_games
FROM (
    SELECT
        season, kind AS code, count(DISTINCT game_id) AS games,
        count(DISTINCT game_id) FILTER (game_id IN (SELECT gameid FROM play_feed)) AS games_with_events
    FROM labelled_gamelogs
    WHERE fetched_at IS NULL
    GROUP BY season, kind
)
