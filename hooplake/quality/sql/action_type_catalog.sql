-- uses: stg_plays, landed_plays
SELECT
    s.action_type, s.subtype, count(*) AS events, count(DISTINCT s.game_id) AS games,
    CAST(min(s.game_date) AS DATE) AS first_date, CAST(max(s.game_date) AS DATE) AS last_date,
    count(*) FILTER (r.actiontype = '' AND s.action_type IN ('Block', 'Steal')) AS backfilled
FROM stg_plays s
JOIN landed_plays r ON r.gameid = s.game_id AND r.actionnumber = s.action_number AND r.actionid = s.action_id
GROUP BY ALL
