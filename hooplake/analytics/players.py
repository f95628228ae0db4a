"""Player stats derived from staged plays with a `points` column, since the feed provides only team totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.events import (
    FREE_THROW,
    MADE_SHOT,
    MISSED_SHOT,
    TURNOVER,
    is_clutch_time,
    is_credited,
    is_shot,
)
from hooplake.functions.measures import safe_divide, rollup_level, true_shooting
from hooplake.functions.seasons import is_in_date_range
from hooplake.functions.tallies import BOX_SCORE_STATS, box_score_aggregates
from hooplake.schemas import SEASON
from hooplake.sources.warehouse import GOLD, Warehouse

LEADERBOARD_STATS = ("pts", "reb", "stl", "blk", "fg3m")
LEADERBOARD_SIZE = 10

# A heave is a shot from at least 36 feet with under three seconds left. From the 2025-26 season on, a
# missed heave does not count as a field goal attempt for the player.
HEAVE_FEET, HEAVE_SECONDS = 36, 3
HEAVE_RULE_START_DATE = date(2025, 10, 1)

# 2 ** 14 registers keep a sketch at 16 KB and its standard error under 1%.
_SKETCH_BITS = 14


def build_player_box_scores(plays: DataFrame) -> DataFrame:
    """Aggregate plays into one box score per game and player."""
    team_id = F.min(F.when(F.col("team_id") != 0, F.col("team_id"))).alias("team_id")
    player_events = plays.filter(is_credited(F.col("player_id")))
    return player_events.groupBy("game_id", "player_id", *SEASON).agg(
        team_id, *box_score_aggregates(*BOX_SCORE_STATS)
    )


def rank_stat_leaders(
    box_scores: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the `top_n` players per season, season type and stat, breaking ties by fewest games played.

    Spark keeps only each task's best `top_n` rows before the shuffle for the ranking window.
    """
    totals = box_scores.groupBy(*SEASON, "player_id").agg(
        F.count("*").alias("games"),
        *(F.sum(stat).alias(stat) for stat in LEADERBOARD_STATS)
    )
    unpivoted = totals.unpivot(
        [*SEASON, "player_id", "games"], list(LEADERBOARD_STATS), "stat", "total"
    )
    rank_window = Window.partitionBy(*SEASON, "stat").orderBy(
        F.desc("total"), "games", "player_id"
    )
    ranked = unpivoted.filter(F.col("total") > 0).withColumn(
        "position", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("position") <= top_n).selectExpr(
        *SEASON,
        "stat",
        "position",
        "player_id",
        "games",
        "total",
        "total / games AS per_game"
    )


def is_clutch_attempt() -> Column:
    """Return whether an event is a player's shot, free throw or turnover in clutch time."""
    is_usage_event = F.col("action_type").isin(
        MADE_SHOT, MISSED_SHOT, FREE_THROW, TURNOVER
    )
    return (
        is_clutch_time(F.col("quarter"), F.col("minutes_left"))
        & is_credited(F.col("player_id"))
        & is_usage_event
    )


def compute_clutch_totals(plays: DataFrame) -> DataFrame:
    """Compute each player's scoring and efficiency in clutch time, per season and season type."""
    by_player = plays.filter(is_clutch_attempt()).groupBy(*SEASON, "player_id")
    totals = by_player.agg(
        F.count_distinct("game_id").alias("games"),
        *box_score_aggregates("pts", "fgm", "fga", "fta", "tov")
    )
    return totals.withColumn(
        "ts_pct", true_shooting(F.col("pts"), F.col("fga"), F.col("fta"))
    )


def compute_season_shooting(plays: DataFrame) -> DataFrame:
    """Compute each player's field goal percentages per season and season type, applying the heave rule."""
    is_final_seconds = (F.col("minutes_left") == 0) & (
        F.col("seconds_left") < HEAVE_SECONDS
    )
    is_heave = ((F.col("shot_distance") >= HEAVE_FEET) & is_final_seconds).eqNullSafe(
        True
    )
    is_made = F.col("action_type") == MADE_SHOT
    is_three = F.col("shot_value") == 3
    is_attempt = is_made | ~(
        is_heave & is_in_date_range(F.col("game_date"), HEAVE_RULE_START_DATE, None)
    )
    shots = plays.filter(
        is_shot(F.col("action_type")) & is_credited(F.col("player_id"))
    )
    totals = shots.groupBy(*SEASON, "player_id").agg(
        F.count_if(is_heave).alias("heaves"),
        F.count_if(is_attempt).alias("fga"),
        F.count_if(is_made).alias("fgm"),
        F.count_if(is_attempt & is_three).alias("fg3a"),
        F.count_if(is_made & is_three).alias("fg3m"),
    )
    fgm, fga = F.col("fgm"), F.col("fga")
    return totals.withColumns(
        {
            "fg_pct": safe_divide(fgm, fga),
            "efg_pct": safe_divide(fgm + 0.5 * F.col("fg3m"), fga),
        }
    )


def build_monthly_player_sketches(plays: DataFrame) -> DataFrame:
    """Return the player event count and a mergeable HyperLogLog sketch of player ids for each month."""
    month = F.substring("game_date", 1, 7).alias("game_month")
    by_month = plays.filter(is_credited(F.col("player_id"))).groupBy("season_id", month)
    return by_month.agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct player counts per month, per season and overall by merging the sketches."""
    rollup_df = sketches.rollup("season_id", "game_month").agg(
        rollup_level("month").alias("level"),
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )
    return rollup_df.filter(F.col("events") > 0).select(
        "level", "season_id", "game_month", "events", "players"
    )


def count_players(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Write the gold table `monthly_player_sketches` and estimate distinct player counts from it."""
    return estimate_distinct_players(
        warehouse.save(
            GOLD, "monthly_player_sketches", build_monthly_player_sketches(plays)
        )
    )
