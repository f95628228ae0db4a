"""Reconciliation of box scores against the play-by-play data for the same games."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import is_credited
from hooplake.functions.matchups import is_listed_at_home, is_listed_away
from hooplake.functions.measures import FREE_THROW_WEIGHT, indicator
from hooplake.functions.tallies import box_score_aggregates
from hooplake.operators.joins import build_key_lookup
from hooplake.operators.sequences import Sequences
from hooplake.plans.possessions import flag_events
from hooplake.schemas import BOX_KEY
from hooplake.session import materialize

_COMPARED_STATS = ("pts", "fgm", "fga", "fta")


def compare_totals(staged_gamelogs: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare each box score with the totals recomputed from its team's events, skipping games with no events."""
    play_totals = materialize(
        plays.groupBy(*BOX_KEY).agg(
            F.struct(*box_score_aggregates(*_COMPARED_STATS)).alias("recount")
        )
    )
    gamelogs_with_plays = staged_gamelogs.join(
        build_key_lookup(play_totals, ["game_id"]), "game_id", "left_semi"
    )
    column_pairs = [
        (
            F.col(name).alias(f"box_{name}"),
            F.zeroifnull(F.col("recount")[name]).alias(f"play_{name}"),
        )
        for name in _COMPARED_STATS
    ]
    comparison = gamelogs_with_plays.join(play_totals, list(BOX_KEY), "left").select(
        *BOX_KEY, *(column for pair in column_pairs for column in pair)
    )
    match_conditions = (
        F.col(f"box_{name}") == F.col(f"play_{name}") for name in _COMPARED_STATS
    )
    return comparison.withColumn("is_match", indicator(reduce(and_, match_conditions)))


def compare_possessions(staged_gamelogs: DataFrame, games: Sequences) -> DataFrame:
    """Compare each team's possession count per game with the standard box score estimate.

    The possession rules only consider adjacent events, so small differences are expected. A large `gap`
    indicates truncated or out-of-order events. Teams with no events in the game are omitted.
    """
    flagged = flag_events(games).rows().filter(is_credited(F.col("team_id")))
    counted = flagged.groupBy(*BOX_KEY).agg(F.sum("is_possession_end").alias("counted"))
    estimate = (
        F.col("fga").cast("double")
        - F.col("oreb")
        + F.col("tov")
        + FREE_THROW_WEIGHT * F.col("fta")
    )
    estimated = staged_gamelogs.select(*BOX_KEY, estimate.alias("estimated"))
    return counted.join(estimated, list(BOX_KEY)).withColumn(
        "gap", F.col("counted") - F.col("estimated")
    )


def compare_sides(inferred_sides: DataFrame, gamelogs: DataFrame) -> DataFrame:
    """Compare each game's inferred home and away teams with its matchup text and add a `verdict` column."""
    matchup = F.col("matchup")
    listed_sides = gamelogs.groupBy("game_id").agg(
        _unique_team(is_listed_at_home(matchup)).alias("listed_home_id"),
        _unique_team(is_listed_away(matchup)).alias("listed_away_id"),
    )
    home = F.col("home_team_id")
    away = F.col("away_team_id")
    listed_home = F.col("listed_home_id")
    listed_away = F.col("listed_away_id")
    verdict = (
        F.when(listed_home.isNull() | listed_away.isNull(), "unlisted")
        .when(~is_credited(home) | ~is_credited(away), "not_inferred")
        .when((home == listed_home) & (away == listed_away), "agree")
        .otherwise("disagree")
    )
    return inferred_sides.join(listed_sides, "game_id", "left").withColumn(
        "verdict", verdict
    )


def _unique_team(condition: Column) -> Column:
    """Aggregate to the team id if exactly one team matches `condition`, otherwise null."""
    team_id = F.when(condition, F.col("team_id"))
    return F.when(F.min(team_id) == F.max(team_id), F.min(team_id))
