"""Elo ratings, updated once per game day.

Each day depends on earlier days, but games within a day are independent. One job per day would be mostly overhead,
so days are solved in batches by fixed-point iteration: start from constant ratings, compute every game's update,
take each team's cumulative sum as the next estimate, and repeat. The first day starts out exact, and each iteration
makes at least one more day exact. In practice ratings converge in a few dozen iterations, regardless of batch size.
"""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.versions import keep_latest_row
from hooplake.session import materialize, max_task_rows, scratch_folder

INITIAL_RATING = 1500.0
K_FACTOR = 20
ELO_SCALE = 400

# Ratings have converged when no rating changes by more than this in an iteration. It is near their sums' precision.
_CONVERGENCE_TOLERANCE = 1e-10
_CHECKPOINT_INTERVAL = 6
_MAX_BATCH_DAYS = 366


class _DateBatch(NamedTuple):
    first: date
    last: date
    days: int
    pairings: int


def compute_elo_history(team_games: DataFrame) -> DataFrame:
    """Compute each team's rating before and after every date it played. `team_games` has a row per team per game.

    The daily update is `K_FACTOR` times the mean of actual minus expected score over the team's games that day.
    """
    spark = team_games.sparkSession
    scratch_dir = scratch_folder(spark, "elo")
    pairings = team_games.groupBy("game_date", "team_id", "opponent_id").agg(
        F.count("*").alias("games"),
        F.sum((F.signum("margin") + 1) / 2).alias("results"),
    )
    # Write in date order so that each batch can skip most data outside its date range.
    pairings.orderBy("game_date", "team_id", "opponent_id").write.parquet(
        f"{scratch_dir}/pairings"
    )
    pairings = spark.read.schema(pairings.schema).parquet(f"{scratch_dir}/pairings")
    # Safe to collect: there is only one row per game date.
    batches = _plan_date_batches(
        sorted(pairings.groupBy("game_date").count().collect()), max_task_rows(spark)
    )

    history_reader = spark.read.schema(
        "team_id bigint, game_date date, games bigint, rating_before double, rating_after double"
    )
    latest_ratings = history_reader.parquet()
    history_paths = []
    for batch in batches:
        if history_paths:
            latest_ratings = materialize(
                keep_latest_row(
                    latest_ratings.union(history_reader.parquet(history_paths[-1])),
                    ["team_id"],
                    "game_date",
                )
            )
        batch_pairings = pairings.filter(
            F.col("game_date").between(batch.first.isoformat(), batch.last.isoformat())
        )
        with_prior_ratings = batch_pairings.join(
            latest_ratings.select("team_id", "rating_after"), "team_id", "left"
        )
        opening_rating = F.coalesce("rating_after", F.lit(INITIAL_RATING))
        rated_pairings = with_prior_ratings.withColumns(
            {"opening": opening_rating, "rating": opening_rating}
        ).drop("rating_after")
        history_paths.append(f"{scratch_dir}/history/{batch.first}")
        _aggregate_daily_updates(
            _solve_ratings(rated_pairings, batch.days)
        ).write.parquet(history_paths[-1])
    return history_reader.parquet(*history_paths)


def _plan_date_batches(
    daily_counts: Iterable[tuple[date, int]], max_pairings: int
) -> list[_DateBatch]:
    """Batch consecutive days up to `max_pairings` pairings, which bounds the size of each per-team window."""
    batches: list[_DateBatch] = []
    for day, num_pairings in daily_counts:
        current = batches[-1] if batches else None
        if (
            current
            and current.pairings + num_pairings <= max_pairings
            and current.days < _MAX_BATCH_DAYS
        ):
            batches[-1] = _DateBatch(
                current.first, day, current.days + 1, current.pairings + num_pairings
            )
        else:
            batches.append(_DateBatch(day, day, 1, num_pairings))
    return batches


def _result_residual() -> Column:
    """Return a pairing's actual minus expected score. The opponent's rating comes from the reverse pairing's row."""
    pairing_window = Window.partitionBy(
        "game_date",
        F.least("team_id", "opponent_id"),
        F.greatest("team_id", "opponent_id"),
    )
    rating_diff = F.sum("rating").over(pairing_window) - 2 * F.col("rating")
    return F.col("results") - F.col("games") / (1 + F.pow(10, rating_diff / ELO_SCALE))


def _solve_ratings(rated_pairings: DataFrame, num_days: int) -> DataFrame:
    """Iteratively solve for each pairing's `rating` before its date, starting from each team's `opening` rating."""
    team_window = Window.partitionBy("team_id").orderBy(F.unix_date("game_date"))
    prior_days_window = team_window.rangeBetween(Window.unboundedPreceding, -1)
    update_cols = {
        "guess": F.col("rating"),
        "move": K_FACTOR * _result_residual() / F.col("day_games"),
    }
    updated_rating = F.col("opening") + F.zeroifnull(
        F.sum("move").over(prior_days_window)
    )
    rated_pairings = rated_pairings.withColumn(
        "day_games", F.sum("games").over(Window.partitionBy("team_id", "game_date"))
    )
    for solved_days in range(1, num_days, _CHECKPOINT_INTERVAL):
        for _ in range(min(_CHECKPOINT_INTERVAL, num_days - solved_days)):
            rated_pairings = rated_pairings.withColumns(update_cols).withColumn(
                "rating", updated_rating
            )
        rated_pairings = materialize(rated_pairings)
        if rated_pairings.filter(
            F.abs(F.col("rating") - F.col("guess")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    return rated_pairings


def _aggregate_daily_updates(rated_pairings: DataFrame) -> DataFrame:
    by_team_date = rated_pairings.withColumn("surprise", _result_residual()).groupBy(
        "team_id", "game_date"
    )
    return by_team_date.agg(
        F.sum("games").alias("games"),
        F.max("rating").alias("rating_before"),
        (F.max("rating") + K_FACTOR * F.sum("surprise") / F.sum("games")).alias(
            "rating_after"
        ),
    )
