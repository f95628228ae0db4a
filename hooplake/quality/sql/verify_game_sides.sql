-- uses: game_sides
SELECT *, CASE
    WHEN listed_home_id IS NULL OR listed_away_id IS NULL THEN 'unlisted'
    WHEN coalesce(home_team_id, 0) = 0 OR coalesce(away_team_id, 0) = 0 THEN 'not_inferred'
    WHEN home_team_id = listed_home_id AND away_team_id = listed_away_id THEN 'agree'
    ELSE 'disagree' END AS verdict
FROM game_sides
LEFT JOIN (
    SELECT game_id, min(team_id) AS listed_home_id FROM gamelog_feed WHERE contains(matchup, ' vs. ')
    GROUP BY ALL HAVING count(DISTINCT team_id) = 1
) USING (game_id)
LEFT JOIN (
    SELECT game_id, min(team_id) AS listed_away_id FROM gamelog_feed WHERE contains(matchup, ' @ ')
    GROUP BY ALL HAVING count(DISTINCT team_id) = 1
) USING (game_id)
