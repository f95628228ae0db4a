-- uses: flagged_plays
SELECT
    coalesce(action_type, '') AS first_type,
    coalesce(next_action_type, '') AS second_type,
    coalesce(next_next_action_type, '') AS third_type,
    count(*) AS occurrences,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_sequences
FROM (SELECT * FROM flagged_plays QUALIFY place + 2 <= max(place) OVER (PARTITION BY game_id))
GROUP BY 1, 2, 3
QUALIFY 200 * occurrences >= total_sequences
