"""Probability models for shot makes, in-game home wins and pregame home wins."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.events import HOME, MADE_SHOT, is_shot, running_score
from hooplake.functions.measures import indicator
from hooplake.learning.backtest import Backtest, ModelSpec, backtest
from hooplake.operators.sequences import Sequences
from hooplake.schemas import EVENT_KEY
from hooplake.session import materialize
from hooplake.sources.warehouse import Warehouse

# The first day of the 2025-26 season.
HOLDOUT_START_DATE = date(2025, 10, 1)

# Keywords in `subtype` that identify the shot type.
SHOT_TYPE_KEYWORDS = (
    "Dunk",
    "Layup",
    "Tip",
    "Hook",
    "Float",
    "Bank",
    "Fadeaway",
    "Pullup",
    "Step Back",
    "Running",
)

# Knots, in feet, of the linear spline on shot distance.
_DISTANCE_KNOTS = (0, 2, 4, 6, 14, 22, 30)
_COURT_FEET = 50

_QUARTERS, _QUARTER_MINUTES = 4, 12
_DECISIVE_LEAD = 40

# Shrink each team's mean margin with a prior of this many zero-margin games.
_PRIOR_GAMES = 10


def backtest_shot_quality(
    warehouse: Warehouse, plays: DataFrame, held_out_from: date = HOLDOUT_START_DATE
) -> Backtest:
    """Backtest a `p_make` model on shot distance, value, type, home/away and clock. No feature leaks the outcome."""
    inputs = {
        "feet": _clip(F.col("shot_distance"), 0, _COURT_FEET),
        "word": F.regexp_substr("subtype", F.lit("|".join(SHOT_TYPE_KEYWORDS))),
        "is_three": F.col("shot_value") == 3,
        "is_at_home": F.col("location") == HOME,
        "is_at_buzzer": (F.col("minutes_left") == 0) & (F.col("seconds_left") < 3),
    }
    features = [
        *(F.greatest(F.col("feet") - knot, F.lit(0)) / 10 for knot in _DISTANCE_KNOTS),
        F.col("feet").isNull(),
        *(F.col("word") == keyword for keyword in SHOT_TYPE_KEYWORDS),
        *map(F.col, ("is_three", "is_at_home", "is_at_buzzer")),
    ]
    shots = plays.filter(is_shot(F.col("action_type"))).withColumn(
        "made", indicator(F.col("action_type") == MADE_SHOT)
    )
    spec = ModelSpec(
        "shot_make_model", "made", "p_make", inputs, features, (*EVENT_KEY, "made")
    )
    return backtest(warehouse, spec, shots, held_out_from)


def has_game_state() -> Column:
    """Return a predicate for staged events that have a score, quarter and clock."""
    score = running_score(F.col("score_home"), F.col("score_away"))
    has_clock = F.col("quarter").isNotNull() & F.col("minutes_left").isNotNull()
    return (F.col("score_home") != "") & score.isNotNull() & has_clock


def backtest_win_probability(
    warehouse: Warehouse,
    games: Sequences,
    results: DataFrame,
    held_out_from: date = HOLDOUT_START_DATE,
) -> Backtest:
    """Backtest a `p_home_win` model on lead and time remaining, using decided games at non-neutral venues.

    The rest of a game is approximately a random walk, so the effect of a lead scales with 1 / sqrt(time left),
    while the remaining home advantage scales with sqrt(time left).
    """
    outcomes = (
        _label_decided_games(results)
        .filter(F.col("is_neutral") == 0)
        .select("game_id", "home_won")
    )
    score = running_score(F.col("score_home"), F.col("score_away"))
    game_states = (
        games.transform(lambda df: df.filter(has_game_state())).join(outcomes).rows()
    )

    quarters_left = _QUARTERS - _clip(F.col("quarter"), 1, _QUARTERS)
    minutes = (
        quarters_left * _QUARTER_MINUTES
        + F.col("minutes_left")
        + F.ceil(F.col("seconds_left") / 15) / 4
    )
    inputs = {
        "lead": _clip(F.col("home_lead"), -_DECISIVE_LEAD, _DECISIVE_LEAD),
        "minutes": minutes,
    }
    lead = F.col("lead")
    sqrt_time = F.sqrt(F.col("minutes") + 0.25)
    features = [lead / sqrt_time, lead / 10, sqrt_time / 10]
    columns = (*EVENT_KEY, "home_lead", "home_won")
    spec = ModelSpec(
        "win_probability_model", "home_won", "p_home_win", inputs, features, columns
    )
    return backtest(
        warehouse,
        spec,
        game_states.withColumn("home_lead", score.home - score.away),
        held_out_from,
    )


def backtest_pregame_forecast(
    warehouse: Warehouse, results: DataFrame, held_out_from: date = HOLDOUT_START_DATE
) -> Backtest:
    """Backtest a `p_home_win` model on the venue and both teams' margins from strictly earlier dates."""
    results = materialize(results)
    form = materialize(_compute_pregame_form(results))
    games = _label_decided_games(results)
    for side in ("home", "away"):
        games = games.join(
            form.toDF(f"{side}_team_id", "game_date", side),
            [f"{side}_team_id", "game_date"],
        )

    # Round to half points; the form estimates are too noisy to justify more precision.
    form_diffs = {
        span: F.rint(2 * (F.col("home")[span] - F.col("away")[span])) / 2
        for span in ("season", "ever")
    }
    inputs = form_diffs | {"is_neutral": F.col("is_neutral")}
    features = [F.col("season") / 10, F.col("ever") / 10, F.col("is_neutral")]
    columns = ("game_id", "game_date", "home_team_id", "away_team_id", "home_won")
    spec = ModelSpec(
        "game_winner_forecast", "home_won", "p_home_win", inputs, features, columns
    )
    return backtest(warehouse, spec, games, held_out_from)


def _label_decided_games(results: DataFrame) -> DataFrame:
    home_won = indicator(F.col("winner_team_id") == F.col("home_team_id"))
    return results.filter(F.col("winner_team_id").isNotNull()).withColumn(
        "home_won", home_won
    )


def _compute_pregame_form(results: DataFrame) -> DataFrame:
    """Compute each team's shrunk mean margin before each game date, season-to-date (`season`) and all-time (`ever`).

    Games are pre-aggregated by day, which bounds a team's window partition by the number of calendar days.
    """
    team_games = results.withColumn(
        "margin", F.col("home_pts").cast("double") - F.col("away_pts")
    ).unpivot(
        ["season_id", "game_date", "margin"],
        ["home_team_id", "away_team_id"],
        "side",
        "team_id",
    )
    team_margin = F.when(F.col("side") == "home_team_id", F.col("margin")).otherwise(
        -F.col("margin")
    )
    daily_totals = team_games.groupBy("team_id", "season_id", "game_date").agg(
        F.count("*").alias("games"), F.sum(team_margin).alias("margin")
    )

    def mean_margin(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("game_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(
            F.sum("margin").over(window) / (F.sum("games").over(window) + _PRIOR_GAMES)
        )

    all_time_form = daily_totals.withColumn("ever", mean_margin("team_id"))
    form = all_time_form.withColumn("season", mean_margin("team_id", "season_id"))
    return form.select("team_id", "game_date", F.struct("season", "ever"))


def _clip(value: Column, lower: int, upper: int) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
