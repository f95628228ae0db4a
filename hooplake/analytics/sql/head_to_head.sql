-- uses: team_games
SELECT
    season_id, season_type, team_id, opponent_id,
    count(*) AS games, count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
    CAST(sum(margin) AS BIGINT) AS point_diff, min(game_date) AS first_date, max(game_date) AS last_date
FROM team_games
GROUP BY ALL
