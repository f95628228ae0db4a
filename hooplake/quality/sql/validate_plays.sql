-- uses: scored_events
WITH timed AS (
    SELECT gameid, clock > lag(clock) OVER (PARTITION BY gameid, period ORDER BY actionnumber, actionid) AS rose
    FROM (SELECT DISTINCT * FROM play_feed)
    WHERE period IS NOT NULL AND regexp_full_match(clock, 'PT[0-9]{2}M[0-9]{2}\.[0-9]{2}S')
), scored AS (
    SELECT gameid, home < lag(home) OVER game OR away < lag(away) OVER game AS fell
    FROM scored_events
    WINDOW game AS (PARTITION BY gameid ORDER BY actionnumber, actionid)
), numbers AS (
    SELECT
        gameid, actionnumber, count(*) AS delivered, count(DISTINCT actionid) AS sharing,
        count(DISTINCT actionid) FILTER (
            regexp_full_match(clock, 'PT[0-9]{2}M[0-9]{2}\.[0-9]{2}S') IS NOT TRUE) AS untimed
    FROM play_feed
    GROUP BY ALL
)
SELECT
    gameid,
    CAST(sum(delivered) AS BIGINT) AS delivered_rows,
    CAST(sum(sharing) AS BIGINT) AS events,
    count(*) FILTER (sharing > 1) AS shared_numbers,
    CAST(sum(untimed) AS BIGINT) AS bad_clocks,
    (SELECT count(*) FROM timed WHERE timed.gameid = numbers.gameid AND rose) AS clock_reversals,
    (SELECT count(*) FROM scored WHERE scored.gameid = numbers.gameid AND fell) AS score_drops,
    CAST(gameid IN (SELECT game_id FROM gamelog_feed) AS INTEGER) AS has_box_score
FROM numbers
GROUP BY gameid
