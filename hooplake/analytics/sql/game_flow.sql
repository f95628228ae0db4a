-- uses: scored_events
SELECT *, CASE WHEN final_home > final_away THEN max_away_lead WHEN final_home < final_away THEN max_home_lead END
    AS comeback
FROM (
    SELECT
        gameid,
        last(home ORDER BY actionnumber, actionid) AS final_home,
        last(away ORDER BY actionnumber, actionid) AS final_away,
        count(*) FILTER (flipped) AS lead_changes,
        count(*) FILTER (levelled) AS times_tied,
        greatest(max(home - away), 0) AS max_home_lead,
        greatest(max(away - home), 0) AS max_away_lead
    FROM (
        SELECT
            *,
            (home > away) <> lag(home > away) OVER (PARTITION BY gameid, home = away ORDER BY actionnumber, actionid)
                AS flipped,
            home = away AND lag(home <> away) OVER (PARTITION BY gameid ORDER BY actionnumber, actionid) AS levelled
        FROM scored_events
    )
    GROUP BY ALL
)
