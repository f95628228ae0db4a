-- uses: stg_gamelogs, plays_with_points
SELECT *, if(box_pts = play_pts AND box_fgm = play_fgm AND box_fga = play_fga AND box_fta = play_fta, 1, 0) AS is_match
FROM (
    SELECT
        game_id, team_id,
        pts AS box_pts, CAST(coalesce(sum(points), 0) AS BIGINT) AS play_pts,
        fgm AS box_fgm, count(*) FILTER (action_type = 'Made Shot') AS play_fgm,
        fga AS box_fga, count(*) FILTER (action_type IN ('Made Shot', 'Missed Shot')) AS play_fga,
        fta AS box_fta, count(*) FILTER (action_type = 'Free Throw') AS play_fta
    FROM stg_gamelogs
    LEFT JOIN plays_with_points USING (game_id, team_id)
    WHERE game_id IN (SELECT game_id FROM plays_with_points)
    GROUP BY ALL
)
