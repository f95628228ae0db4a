-- uses: landed_plays
WITH sided AS (
    SELECT gameid, location, [actionnumber, actionid] AS place, nullif(personid, 0) AS player, playername,
        actiontype IS NOT DISTINCT FROM 'Substitution' AS is_swap,
        nullif(regexp_extract(description, '(?s)^SUB: (.+?) FOR ', 1), '') AS name_in
    FROM landed_plays
    WHERE location IN ('h', 'v')
), weighed AS (
    SELECT s.gameid, s.place, own.player,
        coalesce(arg_max(own.is_swap, own.place) FILTER (own.place < s.place), true) AS is_off_court,
        min(own.place) FILTER (own.place > s.place) AS next_place
    FROM sided s
    JOIN sided own USING (gameid, location)
    WHERE s.is_swap AND own.player IS NOT NULL AND own.player IS DISTINCT FROM s.player
    GROUP BY ALL
    HAVING bool_or(own.playername = s.name_in)
)
SELECT gameid AS game_id, place[1] AS action_number, place[2] AS action_id, location, s.player AS player_out_id,
    name_in, count(w.player) AS candidates,
    first(w.player ORDER BY is_off_court DESC, next_place NULLS LAST, w.player) AS player_in_id
FROM sided s
LEFT JOIN weighed w USING (gameid, place)
WHERE is_swap
GROUP BY ALL
