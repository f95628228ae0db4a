"""Profiling of action types and sequences in the plays, to find cases the possession rules don't handle."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hooplake.operators.sequences import Sequences
from hooplake.session import materialize

MIN_SUPPORT = 0.005

_TRIGRAM_COLUMNS = ("first_type", "second_type", "third_type")


def action_types(plays: DataFrame) -> DataFrame:
    """Summarize each action type and subtype. `plays` must be staged and retain the raw `actiontype` column."""
    game_date = F.col("game_date").cast("date")
    is_backfilled = F.col("actiontype") != F.col("action_type")
    per_game = plays.groupBy(
        "action_type", "subtype", "game_id", game_date.alias("day")
    ).agg(F.count("*").alias("events"), F.count_if(is_backfilled).alias("backfilled"))
    return per_game.groupBy("action_type", "subtype").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("games"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("backfilled").alias("backfilled"),
    )


def frequent_sequences(games: Sequences, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return exact counts for the action type trigrams with a relative frequency of at least `min_support`."""
    action = F.coalesce("action_type", F.lit(""))

    def build_trigram(window: WindowSpec) -> dict[str, Column]:
        return dict(
            zip(
                _TRIGRAM_COLUMNS,
                (action, F.lead(action).over(window), F.lead(action, 2).over(window)),
            )
        )

    trigrams = (
        games.keep("action_type")
        .with_neighbours(build_trigram, ahead=2)
        .rows()
        .dropna(subset="third_type")
    )
    counts = materialize(
        trigrams.groupBy(*_TRIGRAM_COLUMNS).agg(F.count("*").alias("occurrences"))
    )
    with_total = counts.withColumn(
        "total_sequences", counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(
        F.col("occurrences") / F.col("total_sequences") >= min_support
    )
