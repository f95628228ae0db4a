-- uses: stg_plays
SELECT
    *,
    action_type IN ('Made Shot', 'Missed Shot') AS is_shot,
    CASE action_type
        WHEN 'Made Shot' THEN coalesce(shot_value, 0)
        WHEN 'Free Throw' THEN if(contains(description, 'MISS'), 0, 1)
        ELSE 0 END AS points
FROM stg_plays
