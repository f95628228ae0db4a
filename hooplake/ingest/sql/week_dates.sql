-- uses: accepted_gamelogs
SELECT week_start, week_start + unnest([0, 1, 2, 3, 4, 5, 6]) AS game_day
FROM (
    SELECT DISTINCT CAST(date_trunc('week', min(game_day)) AS DATE) AS week_start
    FROM accepted_gamelogs
    WHERE kind <> '5'
    GROUP BY game_id
)
