"""Opponent-adjusted team ratings and adjusted plus-minus for players, fitted by ridge regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.measures import safe_divide
from hooplake.functions.seasons import REGULAR_SEASON
from hooplake.operators.ridge import fit_effects, explode_signed_members
from hooplake.session import materialize

# Each team gets a prior of five tied games against a team rated 100, which anchors disconnected groups of teams.
AVERAGE_RATING = 100
PRIOR_GAMES = 5

# Stints are noisy: a player needs about this many possessions before their observed margins carry as much
# weight as the league-average prior.
PRIOR_POSSESSIONS = 2000


def compute_opponent_adjusted_ratings(results: DataFrame) -> DataFrame:
    """Compute each team's regular-season rating from its margins, adjusted for opponent ratings."""
    games = results.filter(F.col("season_type") == REGULAR_SEASON)
    sides = (
        F.array("home_team_id").alias("side"),
        F.array("away_team_id").alias("against"),
    )
    matchups = materialize(
        games.groupBy(F.col("season_id").alias("system"), *sides).agg(
            F.count("*").alias("weight"),
            F.sum(F.col("home_pts") - F.col("away_pts")).alias("margin"),
        )
    )
    teams = _aggregate_by_member(matchups).join(
        fit_effects(matchups, PRIOR_GAMES), ["system", "member"]
    )
    # Derive the sum of opponent effects from the team's normal equation to avoid another join.
    games_played = F.col("weight")
    effect = F.col("effect")
    opponent_effect_sum = (games_played + PRIOR_GAMES) * effect - F.col("margin")
    return teams.select(
        F.col("system").alias("season_id"),
        F.col("member").alias("team_id"),
        games_played.alias("games"),
        (F.col("margin") / games_played).alias("avg_margin"),
        (AVERAGE_RATING + effect).alias("rating"),
        (AVERAGE_RATING + opponent_effect_sum / games_played).alias(
            "schedule_strength"
        ),
    )


def estimate_player_impact(
    stints: DataFrame, prior_possessions: float = PRIOR_POSSESSIONS
) -> DataFrame:
    """Estimate each player's effect on the margin per 100 possessions, controlling for the other nine on court.

    Only stints with all ten players known are used. League-wide home advantage is subtracted before fitting.
    `raw_plus_minus` is the unadjusted on-court margin per 100 possessions, included for comparison.
    """
    possessions = (F.col("home_possessions") + F.col("away_possessions")) / 2
    valid_stints = stints.filter((F.col("is_complete") == 1) & (possessions > 0))
    sides = (
        F.col("home_players").alias("side"),
        F.col("away_players").alias("against"),
    )
    matchups = materialize(
        valid_stints.groupBy(F.lit("league").alias("system"), *sides).agg(
            F.sum(possessions).alias("weight"),
            (100.0 * F.sum("margin")).alias("margin"),
        )
    )
    home_advantage = (
        matchups.agg(safe_divide(F.sum("margin"), F.sum("weight"))).first()[0] or 0.0
    )
    adjusted = matchups.withColumn(
        "margin", F.col("margin") - home_advantage * F.col("weight")
    )
    players = _aggregate_by_member(matchups).join(
        fit_effects(adjusted, prior_possessions), ["system", "member"]
    )
    return players.selectExpr(
        "member AS player_id",
        "weight AS possessions",
        "margin / weight AS raw_plus_minus",
        "effect AS adjusted_plus_minus",
    )


def _aggregate_by_member(matchups: DataFrame) -> DataFrame:
    """Sum each member's weight and signed margin across both sides of the matchups."""
    by_member = explode_signed_members(matchups).groupBy("system", "member")
    return by_member.agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("sign") * F.col("margin")).alias("margin"),
    )
