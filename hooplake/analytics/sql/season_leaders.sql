-- uses: player_game_box
SELECT
    season_id, season_type, stat,
    CAST(row_number() OVER (PARTITION BY season_id, season_type, stat ORDER BY total DESC, games, player_id)
        AS INTEGER) AS position,
    player_id, games, total, total / games AS per_game
FROM (
    SELECT season_id, season_type, stat, player_id, count(*) AS games, CAST(sum(figure) AS BIGINT) AS total
    FROM (UNPIVOT player_game_box ON pts, reb, stl, blk, fg3m INTO NAME stat VALUE figure)
    GROUP BY ALL
)
WHERE total > 0
QUALIFY position <= 10
