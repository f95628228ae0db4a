-- uses: labelled_gamelogs
WITH box AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS teams FROM labelled_gamelogs WHERE fetched_at IS NULL
)
SELECT * FROM (
    SELECT b.game_id, b.team_id, unnest([
        if(b.game_day IS NULL, 'date', NULL),
        if(b.pts <> 2 * CAST(b.fgm AS HUGEINT) + b.fg3m + b.ftm, 'points', NULL),
        if(b.reb <> CAST(b.oreb AS HUGEINT) + b.dreb, 'rebounds', NULL),
        if(b.fgm > b.fga OR b.fg3m > b.fg3a OR b.ftm > b.fta, 'attempts', NULL),
        if(b.wl NOT IN ('W', 'L'), 'result', NULL),
        if(b.teams <> 2, 'unpaired', NULL),
        if(b.wl = 'W' AND b.pts <= o.pts OR b.wl = 'L' AND b.pts >= o.pts, 'winner', NULL),
        if(b.game_date <> o.game_date, 'split_date', NULL)
    ]) AS rule
    FROM box b
    LEFT JOIN box o ON o.game_id = b.game_id AND o.team_id <> b.team_id AND o.teams = 2
)
WHERE rule IS NOT NULL
