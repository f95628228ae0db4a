"""The possession model: infer the home and away teams and flag events that end a possession.

The rules use adjacent events only and compare sides by `location`. An empty string is treated as a regular
value, while a null is neither equal nor unequal to anything.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hooplake.functions.events import (
    FOUL,
    FREE_THROW,
    HOME,
    MADE_SHOT,
    MISSED_SHOT,
    REBOUND,
    SUBSTITUTION,
    TURNOVER,
    VISITOR,
    is_clutch_time,
    is_missed_free_throw,
)
from hooplake.functions.measures import indicator
from hooplake.operators.sequences import Sequences
from hooplake.schemas import EVENT_KEY, EVENT_ORDER, STORED_POSSESSION_FLAGS

# The score column used to infer each side's team ID.
SIDE_SCORES = {"home_team_id": "score_home", "away_team_id": "score_away"}

# Maps each lag/lead column to (source column, offset from the current event).
LAG_LEAD_COLUMNS = {
    "prev_location": ("location", -1),
    "prev_action_type": ("action_type", -1),
    "prev_team_tricode": ("team_tricode", -1),
    "next_action_type": ("action_type", 1),
    "next_location": ("location", 1),
    "next_next_action_type": ("action_type", 2),
    "next_next_location": ("location", 2),
}

# The staged columns that `with_context` and `flag_events` read.
CONTEXT_INPUTS = ("action_type", "location", "team_tricode")
FLAG_INPUTS = (
    *CONTEXT_INPUTS,
    "team_id",
    "score_home",
    "score_away",
    "quarter",
    "minutes_left",
)


def first_score(score_col: str) -> Column:
    """Aggregate to the earliest event with a side's lowest score, compared as a string, including its `team_id`.

    A score first appears on the event that produced it, so that event identifies the side's team.
    """
    return F.min(
        F.when(has_score(score_col), F.struct(score_col, *EVENT_ORDER, "team_id"))
    )


def has_score(score_col: str) -> Column:
    """Check that `score_col` is neither empty nor "0". The value is not trimmed or parsed."""
    return ~F.col(score_col).isin("", "0")


def infer_sides(plays: DataFrame) -> DataFrame:
    """Infer each game's home and away team, or null for a side that never scored. Tolerates duplicate events."""
    team_ids = (
        first_score(score_col)["team_id"].alias(side)
        for side, score_col in SIDE_SCORES.items()
    )
    return plays.groupBy("game_id").agg(*team_ids)


def with_sides(games: Sequences) -> Sequences:
    """Add the game's home and away team IDs to every event."""
    with_first_scores = games.with_totals(
        **{side: first_score(score_col) for side, score_col in SIDE_SCORES.items()}
    )
    return with_first_scores.with_columns(
        **{side: F.col(side)["team_id"] for side in SIDE_SCORES}
    )


def resolved_team_id() -> Column:
    """Return the event's team ID. Events with no player, like team rebounds, have ID 0 and resolve by `location`."""
    side = F.col("location")
    side_team_id = F.when(side == HOME, F.col("home_team_id")).when(
        side == VISITOR, F.col("away_team_id")
    )
    return F.when((F.col("team_id") == 0) & side.isNotNull(), side_team_id).otherwise(
        F.col("team_id")
    )


def with_context(games: Sequences) -> Sequences:
    """Add `LAG_LEAD_COLUMNS`, `is_oreb`, and `is_next_action_oreb`, which is null on a game's last event."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        shifted = {
            name: (
                F.lead(column, offset) if offset > 0 else F.lag(column, -offset)
            ).over(window)
            for name, (column, offset) in LAG_LEAD_COLUMNS.items()
        }
        return shifted | {"has_next": F.lead("action_id").over(window).isNotNull()}

    return games.with_neighbours(
        build_lag_lead_columns, behind=1, ahead=2
    ).with_columns(
        is_oreb=indicator(_is_offensive_rebound(attempt="prev_", rebound="")),
        is_next_action_oreb=F.when(
            F.col("has_next"),
            indicator(_is_offensive_rebound(attempt="", rebound="next_")),
        ),
    )


def is_ft_made() -> Column:
    """Return 0 for a missed free throw and 1 for every other event, including those that aren't free throws."""
    return 1 - indicator(
        is_missed_free_throw(F.col("action_type"), F.col("description"))
    )


def ends_possession() -> Column:
    """Return 1 if the event ends a possession, else 0. Requires the columns added by `with_context`."""
    action = F.col("action_type")
    next_action = F.col("next_action_type")

    def is_opponent_action(prefix: str, action_type: str) -> Column:
        is_opponent = F.col(f"{prefix}location") != F.col("location")
        return (
            (F.col(f"{prefix}action_type") == action_type) & is_opponent
        ).eqNullSafe(True)

    # A foul after a made shot earns a free throw, unless a turnover follows, which indicates an offensive foul.
    is_and_one = is_opponent_action("next_", FOUL) & ~is_opponent_action(
        "next_next_", TURNOVER
    )
    no_oreb = F.col("is_next_action_oreb") == 0
    is_last_free_throw = ~next_action.isin(FREE_THROW, SUBSTITUTION)
    # After a technical free throw the shooting team keeps the ball, so its next action decides the possession.
    keeps_possession = next_action.isin(TURNOVER, MADE_SHOT, MISSED_SHOT) & (
        F.col("next_location") == F.col("location")
    )

    return indicator(
        (action == TURNOVER)
        | ((action == MADE_SHOT) & ~is_and_one)
        | ((action == MISSED_SHOT) & no_oreb)
        | (
            (action == FREE_THROW)
            & no_oreb
            & is_last_free_throw
            & ~keeps_possession.eqNullSafe(True)
        )
    )


def with_possession_ends(games: Sequences, *extra_cols: str) -> Sequences:
    """Add the context columns and `is_possession_end`, passing through the staged columns in `extra_cols`."""
    context = with_context(games.keep(*CONTEXT_INPUTS, *extra_cols))
    return context.with_columns(is_possession_end=ends_possession())


def flag_events(games: Sequences, *extra_cols: str) -> Sequences:
    """Apply `with_possession_ends` and add the home, away and resolved team IDs and the home and clutch flags."""
    games_with_sides = with_sides(games.keep(*FLAG_INPUTS, *extra_cols))
    team_id = resolved_team_id()
    return with_possession_ends(
        games_with_sides, *FLAG_INPUTS, *SIDE_SCORES, *extra_cols
    ).with_columns(
        team_id=team_id,
        is_home_team=indicator(team_id == F.col("home_team_id")),
        is_clutch=indicator(is_clutch_time(F.col("quarter"), F.col("minutes_left"))),
    )


def possession_flags(games: Sequences) -> DataFrame:
    """Return the rows of the possession table. The grain is one row per event, not per possession."""
    flagged = flag_events(games, "description", "season_id", "season_type", "game_date")
    return flagged.rows().select(*STORED_POSSESSION_FLAGS)


def events_in_context(games: Sequences) -> DataFrame:
    """Return each event's key, lag/lead columns, and free throw and rebound flags."""
    context = with_context(
        games.with_columns(is_ft_made=is_ft_made()).keep(*CONTEXT_INPUTS, "is_ft_made")
    )
    return context.rows().select(
        *EVENT_KEY, *LAG_LEAD_COLUMNS, "is_ft_made", "is_oreb", "is_next_action_oreb"
    )


def _is_offensive_rebound(attempt: str, rebound: str) -> Column:
    """Check whether two adjacent events, given by column prefix, are a shot attempt and a rebound by the same side.

    A team rebound recorded between two free throws also counts, which keeps that possession open.
    """
    attempt_type = F.col(f"{attempt}action_type")
    is_free_throw = (attempt_type == FREE_THROW) & F.col(
        f"{attempt}team_tricode"
    ).isNotNull()
    is_same_side = F.col(f"{rebound}location") == F.col(f"{attempt}location")
    return (
        (F.col(f"{rebound}action_type") == REBOUND)
        & is_same_side
        & ((attempt_type == MISSED_SHOT) | is_free_throw)
    )
