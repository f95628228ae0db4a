"""Audits of the play-by-play feed: anomalies within a game and changes introduced by a refetch."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hooplake.functions.events import parse_clock_hundredths_strict, running_score
from hooplake.operators.joins import materialize_lookup
from hooplake.operators.sequences import Sequences
from hooplake.schemas import FEED_EVENT_KEY, FEED_EVENT_ORDER, PLAY_FEED


def count_sequence_anomalies(plays: DataFrame, gamelogs: DataFrame) -> DataFrame:
    """Count duplicate rows, duplicate action numbers, invalid clocks, and clock or score reversals per game."""
    parsed = plays.select(
        *FEED_EVENT_KEY,
        "period",
        parse_clock_hundredths_strict(F.col("clock")).alias("time_left"),
        running_score(F.col("scorehome"), F.col("scoreaway")).alias("score"),
    )
    valid_clock = F.when(
        F.col("time_left").isNotNull(), F.struct("period", "time_left")
    )
    events = (
        Sequences.of(parsed, ["gameid"], FEED_EVENT_ORDER)
        .transform(lambda df: df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
        .with_neighbours(_flag_first_duplicate_number, behind=1, ahead=1)
        .with_previous(last_score=F.col("score"))
        .ordered_by("period", *FEED_EVENT_ORDER)
        .with_previous(last_timed=valid_clock)
    )
    anomalies = (
        events.rows()
        .groupBy("gameid")
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.count("*").alias("events"),
            F.count_if("opens_shared_number").alias("shared_numbers"),
            F.count_if(F.col("time_left").isNull()).alias("bad_clocks"),
            F.expr(
                "count_if(period = last_timed.period AND time_left > last_timed.time_left) clock_reversals"
            ),
            F.expr(
                "count_if(score.home < last_score.home OR score.away < last_score.away) score_drops"
            ),
        )
    )
    box_score_games = gamelogs.select(
        F.col("game_id").alias("gameid"), F.lit(1).alias("has_box_score")
    ).distinct()
    return anomalies.join(box_score_games, "gameid", "left").fillna(
        {"has_box_score": 0}
    )


def refetch_changes(plays: DataFrame, refetches: DataFrame) -> DataFrame:
    """Return the events added, removed or changed by each game's latest refetch."""
    latest = materialize_lookup(
        refetches.groupBy("gameid").agg(F.max("fetched_at").alias("fetched_at"))
    )
    value_cols = sorted(set(PLAY_FEED) - set(FEED_EVENT_KEY))

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *FEED_EVENT_KEY, "fetched_at", F.struct(*value_cols).alias(name)
        )

    old = pack_values(plays.join(latest, "gameid"), "old")
    new = pack_values(
        refetches.join(latest, ["gameid", "fetched_at"], "left_semi"), "new"
    )
    # A single aggregation both deduplicates events and pairs their old and new versions.
    paired = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*FEED_EVENT_KEY, "fetched_at")
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.first("new", ignorenulls=True).alias("new"),
        )
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = F.concat_ws(
        ",",
        *(F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols),
    )
    return paired.filter(~before.eqNullSafe(after)).select(
        *FEED_EVENT_KEY,
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
        "fetched_at",
    )


def _flag_first_duplicate_number(window: WindowSpec) -> dict[str, Column]:
    action_number = F.col("actionnumber")
    is_first = ~action_number.eqNullSafe(F.lag(action_number).over(window))
    return {
        "opens_shared_number": is_first
        & (action_number == F.lead(action_number).over(window))
    }
