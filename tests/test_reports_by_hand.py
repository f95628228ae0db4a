"""Test each report on a small synthetic dataset against values calculated by hand from its definition."""

from datetime import date

from hooplake.analytics import queries
from tests.rows import make_box_score, make_event, make_game, make_event_sequence

REGULAR = ("2024-25", "regular_season")
POST = ("2024-25", "post_season")
PLAYOFF_SEASON_CODE = 42024
DATED_BOX_SCORES = [make_box_score("01", 1), make_box_score("02", 1)]


def jan_date(day):
    return date(2025, 1, day)


def jan_iso_date(day):
    return jan_date(day).isoformat()


def make_player_step(player_id, action, **overrides):
    return action, "h", {"personid": player_id, "teamid": 1, **overrides}


def test_game_results(expect):
    rows = [
        *make_game("01", jan_iso_date(1), winner=2, loser=1),
        make_box_score("02", 3, pts=5, matchup=None, wl="W"),
        make_box_score("02", 2, pts=5, matchup="B @ C"),
        make_box_score("03", 1, pts=1, matchup="A vs. B", wl="W"),
        make_box_score("03", 2, pts=2, matchup="B vs. A"),
        make_box_score("alone", 1, pts=1),
        *make_game("no points", jan_iso_date(1), pts=None),
        make_box_score("two dates", 1, jan_iso_date(1), pts=1),
        make_box_score("two dates", 2, jan_iso_date(2), pts=2),
    ]
    results = [
        ("01", *REGULAR, jan_date(1), 2, 1, 100, 90, 2, 0),
        ("02", *REGULAR, jan_date(10), 2, 3, 5, 5, None, 1),
        ("03", *REGULAR, jan_date(10), 1, 2, 1, 2, 2, 1),
    ]
    expect(queries.game_results, results, gamelog_feed=rows + rows[:1])


def make_three_team_season():
    """Build regular-season games with 100 and 50 possessions, a playoff game with 0, and a game with null turnovers."""
    return [
        *make_game("01", jan_iso_date(1), min=240, fga=80, fta=25, oreb=5, tov=14),
        *make_game(
            "02",
            jan_iso_date(2),
            winner=3,
            loser=1,
            min=260,
            fga=50,
            fta=0,
            oreb=0,
            tov=0,
        ),
        *make_game(
            "03",
            jan_iso_date(3),
            code=PLAYOFF_SEASON_CODE,
            min=0,
            fga=0,
            fta=0,
            oreb=0,
            tov=0,
            wl="w",
        ),
        *make_game("04", jan_iso_date(4), min=240, fga=80, fta=25, oreb=5),
    ]


def test_team_season_metrics(expect):
    metrics = [
        (*REGULAR, 1, 2, 1, 1, 95.0, 95.0, 72.0, 0.0, 190 / 282),
        (*REGULAR, 2, 1, 0, 1, 90.0, 100.0, 100.0, -10.0, 90 / 182),
        (*REGULAR, 3, 1, 1, 0, 100.0, 90.0, 12000 / 260, 20.0, 1.0),
        (*POST, 1, 1, 0, 0, 100.0, 90.0, None, None, None),
        (*POST, 2, 1, 0, 0, 90.0, 100.0, None, None, None),
    ]
    expect(queries.team_season_metrics, metrics, gamelog_feed=make_three_team_season())


def test_league_season_kpis(expect):
    kpis = [
        ("season_type", *REGULAR, 3, 4, 95.0, 3.333333),
        ("season_type", *POST, 2, 2, 95.0, None),
        ("season", "2024-25", None, 3, 6, 95.0, 3.333333),
        ("all", None, None, 3, 6, 95.0, 3.333333),
    ]
    expect(queries.league_season_kpis, kpis, gamelog_feed=make_three_team_season())


def test_standings_by_date(expect):
    rows = [
        *make_game("01", jan_iso_date(1)),
        make_box_score("02", 1, jan_iso_date(5), wl="W"),
        make_box_score("03", 1, jan_iso_date(5), wl="L"),
        make_box_score("02", 3, jan_iso_date(5), wl="l"),
    ]
    standings = [
        (1, 1, 1, 0, 1),
        (1, 2, 0, 1, 2),
        (5, 1, 2, 1, 1),
        (5, 2, 0, 1, 2),
        (5, 3, 0, 0, 2),
    ]
    expect(
        queries.standings_by_date,
        [(*REGULAR, jan_date(day), *rest) for day, *rest in standings],
        gamelog_feed=rows,
    )


def test_head_to_head(expect):
    rows = [
        *make_game("01", jan_iso_date(9)),
        *make_game("02", jan_iso_date(2)),
        *make_game("03", jan_iso_date(5), pts=70),
        *make_game("04", jan_iso_date(3), winner=2, loser=1),
    ]
    records = [
        (*REGULAR, 1, 2, 4, 2, 1, 10, jan_date(2), jan_date(9)),
        (*REGULAR, 2, 1, 4, 1, 2, -10, jan_date(2), jan_date(9)),
    ]
    expect(queries.head_to_head, records, gamelog_feed=rows)


def test_team_streaks(expect):
    games = [
        ("05", 1, "W"),
        ("04", 2, None),
        ("02", 3, "W"),
        ("03", 3, "L"),
        ("01", 4, "W"),
    ]
    streaks = [
        (1, "W", 2, jan_date(1), jan_date(3), 0),
        (2, "L", 1, jan_date(3), jan_date(3), 0),
        (3, "W", 1, jan_date(4), jan_date(4), 1),
    ]
    rows = [
        make_box_score(game_id, 1, jan_iso_date(day), wl=result)
        for game_id, day, result in games
    ]
    expect(
        queries.team_streaks,
        [(*REGULAR, 1, *streak) for streak in streaks],
        gamelog_feed=rows,
    )


def test_team_name_history(expect):
    games = [
        ("01", 1, "Oaks"),
        ("02", 2, None),
        ("03", 3, "Oaks"),
        ("04", 4, "OAKS"),
        ("05", 4, "Oaks"),
    ]
    names = [
        (1, "Oaks", "T1", jan_date(1), jan_date(4), 2),
        (2, "OAKS", "T1", jan_date(4), jan_date(4), 1),
        (3, "Oaks", "T1", jan_date(4), None, 1),
    ]
    rows = [
        make_box_score(game_id, 1, jan_iso_date(day), team_name=name)
        for game_id, day, name in games
    ]
    expect(queries.team_name_history, [(1, *name) for name in names], gamelog_feed=rows)


def test_team_rolling_form(expect):
    # Only the first game has a win and points; it drops out of the rolling window after ten more games.
    rows = [
        make_box_score("00", 1, jan_iso_date(1), wl="W", pts=80, plus_minus=3.0)
    ] + [
        make_box_score(f"{n:02}", 1, jan_iso_date(4), PLAYOFF_SEASON_CODE)
        for n in range(1, 12)
    ]
    form = [
        ("00", jan_date(1), 0, 0, None, None, None),
        ("01", jan_date(4), 1, 1, 80.0, 3.0, 3),
        ("11", jan_date(4), 10, 0, None, None, 0),
    ]
    form += [(f"{n:02}", jan_date(4), n, 1, 80.0, 3.0, 0) for n in range(2, 11)]
    expect(
        queries.team_rolling_form,
        [(game_id, 1, "2024-25", *rest) for game_id, *rest in form],
        gamelog_feed=rows,
    )


def test_venue_rest_splits(expect):
    rows = [row for day in (1, 2, 4) for row in make_game(f"{day}", jan_iso_date(day))]
    rows += make_game("7", jan_iso_date(7), pts=50) + make_game(
        "11", jan_iso_date(11), matchup=None
    )
    splits = [
        (1, "home", "first", 1, 1, 10.0),
        (1, "home", "short", 1, 1, 10.0),
        (1, "home", "normal", 2, 1, 5.0),
    ]
    splits += [
        (2, "away", "first", 1, 0, -10.0),
        (2, "away", "short", 1, 0, -10.0),
        (2, "away", "normal", 2, 0, -5.0),
    ]
    splits += [(1, "neutral", "long", 1, 1, 10.0), (2, "neutral", "long", 1, 0, -10.0)]
    expect(
        queries.venue_rest_splits,
        [("2024-25", *split) for split in splits],
        gamelog_feed=rows,
    )


def test_game_flow(expect):
    scores = ["0 0", "2 0", "2 2", "2 2", "2 10", "x 99", "10 10", "13 10", "0 0"]
    rows = [
        make_event("01", n, scorehome=score.split()[0], scoreaway=score.split()[1])
        for n, score in enumerate(scores)
    ]
    rows += [
        make_event("level", 1, scorehome="4", scoreaway="04"),
        make_event("unscored", 1),
    ]
    expect(
        queries.game_flow,
        [("01", 13, 10, 2, 2, 3, 8, 8), ("level", 4, 4, 0, 0, 0, 0, None)],
        play_feed=rows,
    )


def test_scoring_runs(expect):
    home = ("Made Shot", "h", {"shotvalue": 3})
    away = ("Made Shot", "v", {"shotvalue": 3})
    missed_free_throw = ("Free Throw", "v", {"description": "MISS"})
    second_period_shot = ("Made Shot", "h", {"shotvalue": 2, "period": 2})
    rows = make_event_sequence(
        "01",
        home,
        missed_free_throw,
        home,
        second_period_shot,
        away,
        away,
        ("Free Throw", "v"),
        home,
        home,
        home,
    )
    expect(
        queries.scoring_runs,
        [("01", 1, "h", 8, 3, 1, 1, 4), ("01", 2, "h", 9, 3, 8, 1, 10)],
        play_feed=rows * 2,
    )


def test_period_line_scores(expect):
    shots = [
        ("Made Shot", "h", {"shotvalue": 2, "period": period})
        for period in (1, 4, 4, 5, 7, 0, None)
    ]
    rows = make_event_sequence(
        "01", *shots, ("Free Throw", "h"), ("Made Shot", "v"), ("Free Throw", "")
    )
    expect(
        queries.period_line_scores,
        [("01", "h", 3, 0, 0, 4, 4, 4, 15), ("01", "v", *[0] * 7)],
        play_feed=rows,
    )


def make_five_possessions():
    """Build events for five possessions: home second-chance two, away three, home turnover, away miss, home two."""
    home, away = {"teamid": 1}, {"teamid": 2}
    return make_event_sequence(
        "01",
        ("Missed Shot", "h", home),
        ("Rebound", "h", home),
        ("Made Shot", "h", home | {"shotvalue": 2, "scorehome": "2", "scoreaway": "0"}),
        ("Made Shot", "v", away | {"shotvalue": 3, "scorehome": "2", "scoreaway": "3"}),
        ("Turnover", "h", {"teamid": 0}),
        ("Missed Shot", "v", away),
        ("Rebound", "h", home),
        ("Made Shot", "h", home | {"shotvalue": 2, "scorehome": "4", "scoreaway": "3"}),
    )


def test_team_possession_ratings(expect):
    ratings = [
        (1, 1, 3, 4, 2, 3, 400 / 3, 150.0, -50 / 3, 3.0),
        (2, 1, 2, 3, 3, 4, 150.0, 400 / 3, 50 / 3, 2.0),
    ]
    expected = [(*REGULAR, *rating) for rating in ratings]
    expect(
        queries.team_possession_ratings,
        expected,
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=make_five_possessions(),
    )


def test_possession_origin_scoring(expect):
    origins = [
        (1, "Start", 1, 2, 2.0, 1, 2),
        (1, "Made Shot", 1, 0, 0.0, 0, 0),
        (1, "Missed Shot", 1, 2, 2.0, 0, 0),
    ]
    origins += [(2, "Made Shot", 1, 3, 3.0, 0, 0), (2, "Turnover", 1, 0, 0.0, 0, 0)]
    expected = [("2024-25", *origin) for origin in origins]
    expect(
        queries.possession_origin_scoring,
        expected,
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=make_five_possessions(),
    )


def test_player_game_box(expect):
    shots = [
        make_player_step(7, "Made Shot", shotvalue=3),
        make_player_step(7, "Missed Shot", shotvalue=3),
        make_player_step(7, "Made Shot", teamid=0),
    ]
    free_throws = [
        make_player_step(7, "Free Throw"),
        make_player_step(7, "Free Throw", description="MISS"),
        make_player_step(0, "Free Throw"),
    ]
    other_plays = [
        make_player_step(7, "", description="BLK"),
        make_player_step(7, "", description="Steal"),
        make_player_step(7, "Rebound", teamid=5),
        make_player_step(7, "Foul"),
    ]
    rows = make_event_sequence(
        "01",
        *shots,
        *free_throws,
        *other_plays,
        make_player_step(8, "Turnover", teamid=0),
        make_player_step(8, "foul", teamid=None),
    )
    box_scores = [
        ("01", 7, *REGULAR, 1, 4, 2, 3, 1, 2, 1, 2, 1, 1, 1, 0, 1),
        ("01", 8, *REGULAR, None, *[0] * 10, 1, 0),
    ]
    expect(
        queries.player_game_box,
        box_scores,
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=rows + rows[:1],
    )


def test_season_leaders(expect):
    rows = make_event_sequence(
        "01", *(make_player_step(player, "Rebound") for player in [*range(1, 13), 12])
    ) + make_event_sequence("02", make_player_step(11, "Rebound"))
    leaders = [(1, 12, 1, 2, 2.0), (2, 11, 2, 2, 1.0)] + [
        (player + 2, player, 1, 1, 1.0) for player in range(1, 9)
    ]
    expect(
        queries.season_leaders,
        [(*REGULAR, "reb", *row) for row in leaders],
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=rows,
    )


def test_clutch_scoring(expect):
    clutch_time = {"period": 4, "clock": "PT04M59.90S"}
    non_clutch_times = (
        {"period": 4, "clock": "PT05M00.00S"},
        clutch_time | {"period": 5},
        clutch_time | {"clock": None},
    )
    clutch_plays = [
        make_player_step(7, "Made Shot", shotvalue=3, **clutch_time),
        make_player_step(7, "Free Throw", **clutch_time),
        make_player_step(8, "Turnover", **clutch_time),
    ]
    rows = make_event_sequence(
        "01",
        *clutch_plays,
        make_player_step(9, "Foul", **clutch_time),
        *(
            make_player_step(7, "Made Shot", **game_time)
            for game_time in non_clutch_times
        ),
    )
    totals = [
        (*REGULAR, 7, 2, 4, 1, 2, 1, 0, 4 / 4.88),
        (*REGULAR, 8, 1, 0, 0, 0, 0, 1, None),
    ]
    expect(
        queries.clutch_scoring,
        totals,
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=rows
        + make_event_sequence("02", make_player_step(7, "Missed Shot", **clutch_time)),
    )


def test_player_season_shooting(expect):
    heave = {"shotdistance": 36, "clock": "PT00M02.90S", "shotvalue": 3}
    non_heaves = (
        heave | {"shotdistance": 35},
        heave | {"clock": "PT00M03.00S"},
        heave | {"clock": None, "shotvalue": 2},
    )
    shots = [
        make_player_step(7, "Made Shot", **heave),
        make_player_step(7, "Missed Shot", **heave),
        *(make_player_step(7, "Missed Shot", **overrides) for overrides in non_heaves),
    ]
    rows = make_event_sequence("old", *shots) + make_event_sequence(
        "new", *shots, make_player_step(8, "Missed Shot", **heave)
    )
    shooting = [
        (*REGULAR, 7, 2, 5, 1, 4, 1, 0.2, 0.3),
        ("2025-26", "regular_season", 7, 2, 4, 1, 3, 1, 0.25, 0.375),
        ("2025-26", "regular_season", 8, 1, 0, 0, 0, 0, None, None),
    ]
    box_scores = [
        make_box_score("old", 1, "2025-09-30"),
        make_box_score("new", 1, "2025-10-01"),
    ]
    expect(
        queries.player_season_shooting,
        shooting,
        gamelog_feed=box_scores,
        play_feed=rows,
    )


def test_shot_chart_grid(expect):
    shots = [
        (1, "Made", 0),
        (1, "Missed", 49),
        (2, "Missed", 10),
        (1, "Made", -1),
        (1, "Made", None),
        (0, "Made", 0),
    ]
    rows = make_event_sequence(
        "01",
        *(
            make_player_step(7, f"{result} Shot", teamid=team, xlegacy=x, ylegacy=50)
            for team, result, x in shots
        ),
    )
    cells = [
        (1, 0, 1, 2, 1, 0.5, 1 / 3, 2 / 3),
        (1, -1, 1, 1, 1, 1.0, 1.0, 1 / 3),
        (2, 0, 1, 1, 0, 0.0, 1 / 3, 1.0),
    ]
    expect(
        queries.shot_chart_grid,
        [("2024-25", *cell) for cell in cells],
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=rows,
    )


def test_assist_pairs(expect):
    roster = [
        make_player_step(player, "Foul", playername=name)
        for player, name in ((1, "Van Oak"), (2, "Ash"), (3, "Ash"))
    ]
    assists = [
        (4, "Van Oak", 3),
        (4, "Van Oak", None),
        (4, "Ash", 2),
        (4, "van oak", 2),
        (3, "Ash", 2),
    ]
    shots = [
        make_player_step(
            player, "Made Shot", description=f"Layup ({name} 2 AST)", shotvalue=points
        )
        for player, name, points in assists
    ]
    expect(
        queries.assist_pairs,
        [(1, 1, 4, 2, 3, 1), (1, 2, 3, 1, 2, 1)],
        play_feed=make_event_sequence("01", *roster, *shots),
    )


def test_substitution_log(expect, either_limits):
    def make_substitution(outgoing_id, incoming_name, **overrides):
        return make_player_step(
            outgoing_id,
            "Substitution",
            description=f"SUB: {incoming_name} FOR X FOR Y",
            **overrides,
        )

    ash = {"playername": "Ash"}
    opening_plays = [
        make_player_step(1, "Foul", **ash),
        make_substitution(9, "Ash"),
        make_player_step(1, "Foul"),
        make_player_step(3, "Foul", **ash),
        make_player_step(2, "Foul", **ash),
    ]
    rows = make_event_sequence(
        "01",
        *opening_plays,
        make_substitution(3, "Ash"),
        make_substitution(0, "Ash"),
        make_substitution(1, "ash"),
        make_player_step(2, "Substitution"),
    )
    # The ambiguous names resolve, in order, to: the first to act among players not yet seen, the first to act
    # when both candidates are on court, and the player who was subbed out earlier.
    substitutions = [
        (2, 9, "Ash", 3, 3),
        (6, 3, "Ash", 2, 1),
        (7, None, "Ash", 3, 3),
        (8, 1, "ash", 0, None),
        (9, 2, None, 0, None),
    ]
    expect(
        queries.substitution_log,
        [("01", n, n, "h", *rest) for n, *rest in substitutions],
        gamelog_feed=DATED_BOX_SCORES,
        play_feed=rows,
    )
