-- uses: landed_plays, reload_game_plays
-- The staged events of the lake as first landed, and as it stands after refetched games were reloaded.
SELECT
    gameid AS game_id, game_date, actionnumber AS action_number,
    CAST(substr(digits, 1, 2) AS INTEGER) AS minutes_left,
    CAST(substr(digits, 3, 2) AS INTEGER) AS seconds_left,
    CAST(substr(digits, 5, 2) AS INTEGER) AS miliseconds_left,
    period AS quarter, teamid AS team_id, teamtricode AS team_tricode,
    personid AS player_id, playernamei AS player_name_shortened,
    xlegacy, ylegacy, shotdistance AS shot_distance, shotresult AS shot_result, isfieldgoal AS is_fg,
    scorehome AS score_home, scoreaway AS score_away, location, description,
    coalesce(CASE WHEN actiontype = '' THEN described_type END, actiontype) AS action_type,
    subtype, shotvalue AS shot_value, actionid AS action_id, season AS season_id, season_type, is_reloaded
FROM (
    SELECT
        *,
        nullif(regexp_extract(substr(clock, 3, 2) || substr(clock, 6, 2) || substr(clock, 9, 2), '[0-9]{6}'), '')
            AS digits,
        if(regexp_matches(description, 'BLOCK|Block|BLK'), 'Block',
            if(regexp_matches(description, 'STEAL|Steal|STL'), 'Steal', NULL)) AS described_type
    FROM (SELECT *, false AS is_reloaded FROM landed_plays UNION ALL SELECT *, true FROM reload_game_plays)
)
