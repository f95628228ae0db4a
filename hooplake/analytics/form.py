"""Team trends across games: streaks, rolling form, rest days and name history.

Each team's games are ordered by date, then by game id.
"""

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F

from hooplake.analytics.results import team_games
from hooplake.functions.measures import indicator
from hooplake.operators.sequences import Sequences
from hooplake.plans.standings import LOSS, WIN
from hooplake.schemas import BOX_KEY, SEASON

FORM_GAMES = 10

# Inclusive upper bounds for short and normal rest, in days since the previous game.
SHORT_REST, NORMAL_REST = 1, 3

_GAME_ORDER = ("game_date", "game_id")


def compute_streaks(box_scores: DataFrame) -> DataFrame:
    """Return each team's winning and losing streaks per season and season type, ignoring unfinished games."""
    partition_cols = (*SEASON, "team_id")
    completed_games = box_scores.filter(F.col("wl").isin(WIN, LOSS))
    return _group_consecutive_games(
        completed_games, partition_cols, "streak_no", "wl"
    ).agg(
        F.count("*").alias("games"),
        F.min("game_date").alias("start_date"),
        F.max("game_date").alias("end_date"),
        indicator(_is_last_run()).alias("is_latest"),
    )


def build_team_name_history(box_scores: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team names and abbreviations. Reusing an earlier name starts a new version."""
    name_cols = ("team_name", "team_abbreviation")
    return _group_consecutive_games(
        box_scores.dropna(subset=list(name_cols)), ("team_id",), "version", *name_cols
    ).agg(
        F.min("game_date").alias("valid_from"),
        F.when(~_is_last_run(), F.max("next_date")).alias("valid_to"),
        F.count("*").alias("games"),
    )


def compute_rolling_form(
    box_scores: DataFrame, lookback_games: int = FORM_GAMES
) -> DataFrame:
    """Compute each team's pre-game rest days and rolling stats over its previous `lookback_games` games of the season."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-lookback_games, -1)
        return {
            "prior_games": F.count("*").over(lookback_window),
            "prior_wins": F.count_if(F.col("wl") == WIN).over(lookback_window),
            "avg_pts": F.avg("pts").over(lookback_window),
            "avg_plus_minus": F.avg("plus_minus").over(lookback_window),
            **_rest_days_columns(window),
        }

    stat_cols = ("wl", "pts", "plus_minus")
    team_games = box_scores.select(*BOX_KEY, "season_id", "game_date", *stat_cols)
    team_seasons = Sequences.of(team_games, ("season_id", "team_id"), _GAME_ORDER)
    return (
        team_seasons.with_neighbours(build_form_columns, behind=lookback_games)
        .rows()
        .drop(*stat_cols)
    )


def compute_venue_rest_splits(box_scores: DataFrame) -> DataFrame:
    """Aggregate each team's results per season, split by venue and by days since its previous game."""
    games = team_games(box_scores).select(
        "season_id", "team_id", *_GAME_ORDER, "venue", "margin"
    )
    with_rest = (
        Sequences.of(games, ("season_id", "team_id"), _GAME_ORDER)
        .with_neighbours(_rest_days_columns, behind=1)
        .rows()
    )
    rest_days = F.col("days_since_last")
    rest_category = (
        F.when(rest_days.isNull(), "first")
        .when(rest_days <= SHORT_REST, "short")
        .when(rest_days <= NORMAL_REST, "normal")
        .otherwise("long")
    )
    return with_rest.groupBy(
        "season_id", "team_id", "venue", rest_category.alias("rest")
    ).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("margin") > 0).alias("wins"),
        F.avg("margin").alias("avg_margin"),
    )


def _rest_days_columns(window: WindowSpec) -> dict[str, Column]:
    return {"days_since_last": F.datediff("game_date", F.lag("game_date").over(window))}


def _group_consecutive_games(
    df: DataFrame, partition_cols: tuple[str, ...], run_col: str, *value_cols: str
) -> GroupedData:
    """Add `next_date` to each game and group consecutive games with equal `value_cols` into numbered runs."""
    games = Sequences.of(
        df.select(*partition_cols, *_GAME_ORDER, *value_cols),
        partition_cols,
        _GAME_ORDER,
    )
    with_next_date = games.with_neighbours(
        lambda window: {"next_date": F.lead("game_date").over(window)}, ahead=1
    )
    return (
        with_next_date.with_run_numbers(run_col, *value_cols)
        .rows()
        .groupBy(*partition_cols, run_col, *value_cols)
    )


def _is_last_run() -> Column:
    return F.bool_or(F.col("next_date").isNull())
