"""The standings model: each team's record and rank per season and season type.

Teams are keyed by name and abbreviation, so a renamed team has one row per name. Rank is based on wins only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.measures import win_loss_record
from hooplake.operators.ranking import with_dense_rank, with_position
from hooplake.schemas import SEASON, STANDINGS

WIN, LOSS = "W", "L"
STANDINGS_KEY = (*SEASON, "team_name", "team_abbreviation")


def result_counts() -> tuple[Column, Column]:
    """Return the `wins` and `losses` aggregate expressions. Null or unrecognized results are ignored."""
    return F.count_if(F.col("wl") == WIN).alias("wins"), F.count_if(
        F.col("wl") == LOSS
    ).alias("losses")


def team_records(staged: DataFrame) -> DataFrame:
    """Count wins and losses per season, season type and team name."""
    return staged.groupBy(*STANDINGS_KEY).agg(*result_counts())


def ranked_records(staged: DataFrame) -> DataFrame:
    """Return `team_records` with `rnk`, the dense rank by wins."""
    return with_dense_rank(team_records(staged), SEASON, "wins", "rnk")


def with_standing(records: DataFrame) -> DataFrame:
    """Add `rnk` and `wl_record`, derived from `wins` and `losses`."""
    ranked = with_dense_rank(records, SEASON, "wins", "rnk")
    return ranked.withColumn(
        "wl_record", win_loss_record(F.col("wins"), F.col("losses"))
    )


def season_standings(staged: DataFrame) -> DataFrame:
    """Compute the standings for every season in the staged box scores."""
    return with_standing(team_records(staged)).select(*STANDINGS)


def filter_season(standings: DataFrame, season_id: str, season_type: str) -> DataFrame:
    """Filter the standings to one season and season type. The result is empty if either is unknown."""
    return standings.filter(
        (F.col("season_id") == season_id) & (F.col("season_type") == season_type)
    )


def season_overview(
    standings: DataFrame, season_id: str, season_type: str
) -> DataFrame:
    """Return `filter_season` ordered by rank and numbered by `position`. Ties sort by team name, nulls last."""
    return with_position(
        filter_season(standings, season_id, season_type), ["rnk", *_team_name_order()]
    )


def all_seasons_overview(standings: DataFrame) -> DataFrame:
    """Return all standings ordered by season, rank and season type, numbered by `position`."""
    return with_position(
        standings, ["season_id", "rnk", "season_type", *_team_name_order()]
    )


def compare_standings(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each team's previous rank and record to the current standings. Both are null for new rows."""
    previous_prefixed = previous.toDF(*(f"prev_{name}" for name in previous.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"prev_{name}")) for name in STANDINGS_KEY
    ]
    return current.join(previous_prefixed, join_conditions, "left").select(
        *STANDINGS, "prev_rnk", "prev_wl_record"
    )


def _team_name_order() -> list[Column]:
    return [F.asc_nulls_last("team_name"), F.asc_nulls_last("team_abbreviation")]
