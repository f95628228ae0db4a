"""Entry points that fit each rating or model directly from a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.analytics.queries import assist_pairs, game_results, lineup_stints
from hooplake.analytics.results import team_games
from hooplake.functions.events import is_shot
from hooplake.learning import elo, forecasts, networks, ratings, shooters
from hooplake.plans.queries import staged_box_scores, staged_games
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import Warehouse


def team_adjusted_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team ratings based on point margins, adjusted for opponent strength."""
    return ratings.compute_opponent_adjusted_ratings(game_results(spark, feed_dir))


def adjusted_plus_minus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's plus-minus per 100 possessions, adjusted for the other players on court."""
    return ratings.estimate_player_impact(lineup_stints(spark, feed_dir))


def team_elo_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's Elo rating by game date across all seasons."""
    return elo.compute_elo_history(team_games(staged_box_scores(spark, feed_dir)))


def assist_network_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's PageRank score in the league-wide assist network."""
    return networks.compute_playmaker_scores(assist_pairs(spark, feed_dir))


def possession_state_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the expected remaining points in a possession for each event type."""
    return networks.compute_state_values(staged_games(spark, feed_dir))


def similar_shooters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's five nearest neighbours by shot profile."""
    return shooters.find_similar_players(
        shooters.build_shot_profiles(Feeds(spark, feed_dir).plays)
    )


def shooter_archetypes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster players into four shooting archetypes and write their mean profiles to a gold table."""
    return shooters.find_archetypes(
        Warehouse.scratch(spark), Feeds(spark, feed_dir).plays
    )


def shot_make_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the predicted make probability for each shot in the latest season."""
    shots = staged_games(spark, feed_dir, is_shot(F.col("action_type"))).rows()
    return forecasts.backtest_shot_quality(Warehouse.scratch(spark), shots).predictions


def win_probability_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return in-game home win probabilities for the latest season."""
    games = staged_games(spark, feed_dir, forecasts.has_game_state())
    results = game_results(spark, feed_dir)
    return forecasts.backtest_win_probability(
        Warehouse.scratch(spark), games, results
    ).predictions


def game_winner_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the pregame home win probability for each game in the latest season."""
    return forecasts.backtest_pregame_forecast(
        Warehouse.scratch(spark), game_results(spark, feed_dir)
    ).predictions
