-- uses: staged_play_versions
-- Staged events with their sides, neighbours, points and flags. Neighbours are found by position.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY is_reloaded, game_id ORDER BY action_number, action_id) AS place
    FROM staged_play_versions
), sides AS (
    SELECT
        is_reloaded, game_id,
        first(team_id ORDER BY score_home, place) FILTER (score_home NOT IN ('', '0')) AS home_team_id,
        first(team_id ORDER BY score_away, place) FILTER (score_away NOT IN ('', '0')) AS away_team_id
    FROM placed
    GROUP BY ALL
), after_previous AS (
    SELECT
        e.*, p.location AS prev_location, p.action_type AS prev_action_type, p.team_tricode AS prev_team_tricode,
        if(e.action_type = 'Rebound' AND e.location = p.location
            AND (p.action_type = 'Missed Shot' OR p.action_type = 'Free Throw' AND p.team_tricode IS NOT NULL),
            1, 0) AS is_oreb
    FROM placed e
    LEFT JOIN placed p ON p.is_reloaded = e.is_reloaded AND p.game_id = e.game_id AND p.place = e.place - 1
)
SELECT
    e.* REPLACE (
        if(e.team_id = 0 AND e.location IS NOT NULL,
            CASE e.location WHEN 'h' THEN home_team_id WHEN 'v' THEN away_team_id END, e.team_id) AS team_id
    ),
    home_team_id, away_team_id,
    n.action_type AS next_action_type, n.location AS next_location, n.is_oreb AS is_next_action_oreb,
    nn.action_type AS next_next_action_type, nn.location AS next_next_location,
    if(e.action_type = 'Free Throw' AND contains(e.description, 'MISS'), 0, 1) AS is_ft_made,
    CASE e.action_type WHEN 'Made Shot' THEN coalesce(e.shot_value, 0) WHEN 'Free Throw' THEN is_ft_made ELSE 0 END
        AS points,
    if(e.quarter = 4 AND e.minutes_left < 5, 1, 0) AS is_clutch,
    if(CASE e.action_type
        WHEN 'Turnover' THEN true
        WHEN 'Made Shot' THEN (n.action_type = 'Foul' AND n.location <> e.location) IS NOT TRUE
            OR nn.action_type = 'Turnover' AND nn.location <> e.location
        WHEN 'Missed Shot' THEN n.is_oreb = 0
        WHEN 'Free Throw' THEN n.is_oreb = 0 AND n.action_type NOT IN ('Free Throw', 'Substitution')
            AND (n.action_type IN ('Turnover', 'Made Shot', 'Missed Shot') AND n.location = e.location) IS NOT TRUE
    END, 1, 0) AS is_possession_end
FROM after_previous e
JOIN sides s ON s.is_reloaded = e.is_reloaded AND s.game_id = e.game_id
LEFT JOIN after_previous n ON n.is_reloaded = e.is_reloaded AND n.game_id = e.game_id AND n.place = e.place + 1
LEFT JOIN placed nn ON nn.is_reloaded = e.is_reloaded AND nn.game_id = e.game_id AND nn.place = e.place + 2
