"""Team and league season summaries built from staged box scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.analytics.results import team_games
from hooplake.functions.measures import (
    FREE_THROW_WEIGHT,
    safe_divide,
    rollup_level,
    true_shooting,
)
from hooplake.operators.joins import materialize_lookup
from hooplake.operators.ranking import with_dense_rank
from hooplake.plans.standings import result_counts
from hooplake.schemas import SEASON

# Five players for 48 minutes.
REGULATION_MINUTES = 240


def compute_team_metrics(box_scores: DataFrame) -> DataFrame:
    """Compute record, scoring, pace, net rating and true shooting per team, season and season type.

    Possessions are estimated from box scores, so games with nulls in the required stats are excluded.
    """
    numeric_cols = (
        F.col(name).cast("double").alias(name) for name in ("min", "fga", "fta")
    )
    non_ft_possessions = (
        F.col("fga").cast("double") - F.col("oreb") + F.col("tov")
    ).alias("from_play")
    games = team_games(box_scores, "wl", *numeric_cols, non_ft_possessions).selectExpr(
        *SEASON,
        "team_id",
        "own.wl",
        "own.min",
        "own.fga",
        "own.fta",
        "double(own.pts) AS pts",
        "double(opponent.pts) AS opp_pts",
        "opponent.min AS opp_min",
        "own.from_play + opponent.from_play AS both_from_play",
        "own.fta + opponent.fta AS both_fta",
    )
    valid_games = games.dropna(subset=["min", "opp_min", "both_from_play", "both_fta"])
    possessions = (F.sum("both_from_play") + FREE_THROW_WEIGHT * F.sum("both_fta")) / 2
    return valid_games.groupBy(*SEASON, "team_id").agg(
        F.count("*").alias("games"),
        *result_counts(),
        F.avg("pts").alias("pts_per_game"),
        F.avg("opp_pts").alias("opp_pts_per_game"),
        safe_divide(REGULATION_MINUTES * possessions, F.sum("min")).alias("pace"),
        safe_divide(100 * (F.sum("pts") - F.sum("opp_pts")), possessions).alias(
            "net_rating"
        ),
        true_shooting(F.sum("pts"), F.sum("fga"), F.sum("fta")).alias("ts_pct"),
    )


def summarize_league(team_metrics: DataFrame) -> DataFrame:
    """Roll up `compute_team_metrics` output per season type, per season and overall, weighting teams equally."""
    rollup_df = team_metrics.rollup(*SEASON).agg(
        rollup_level("season_type").alias("level"),
        F.count_distinct("team_id").alias("teams"),
        F.sum("games").alias("team_games"),
        F.avg("pts_per_game").alias("avg_ppg"),
        F.round(F.avg("net_rating"), 6).alias("avg_net_rating"),
    )
    return rollup_df.filter(F.col("teams") > 0).select(
        "level", *SEASON, "teams", "team_games", "avg_ppg", "avg_net_rating"
    )


def compute_daily_standings(box_scores: DataFrame) -> DataFrame:
    """Compute standings by team id after each game day, forward-filling records for teams that did not play."""
    # Aggregating by day first limits each window partition to 366 rows, regardless of the number of games.
    date_window = Window.partitionBy(*SEASON, "team_id").orderBy("game_date")
    daily_results = box_scores.groupBy(*SEASON, "team_id", "game_date").agg(
        *result_counts()
    )
    running_totals = daily_results.withColumns(
        {
            "wins": F.sum("wins").over(date_window),
            "losses": F.sum("losses").over(date_window),
            "next_played": F.lead("game_date").over(date_window),
        }
    )
    calendar = box_scores.groupBy(*SEASON).agg(
        F.collect_set("game_date").alias("game_days")
    )
    valid_from = F.col("game_date")
    valid_to = F.col("next_played")
    effective_dates = F.filter(
        "game_days",
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    daily_records = running_totals.join(
        materialize_lookup(calendar), list(SEASON)
    ).select(
        *SEASON,
        F.explode(effective_dates).alias("game_date"),
        "team_id",
        "wins",
        "losses",
    )
    return with_dense_rank(daily_records, (*SEASON, "game_date"), "wins", "rnk")


def compute_head_to_head_records(box_scores: DataFrame) -> DataFrame:
    """Compute each team's record against each opponent, per season and season type."""
    by_matchup = team_games(box_scores).groupBy(*SEASON, "team_id", "opponent_id")
    return by_matchup.agg(
        F.count("*").alias("games"),
        F.count_if(F.col("margin") > 0).alias("wins"),
        F.count_if(F.col("margin") < 0).alias("losses"),
        F.sum("margin").alias("point_diff"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
