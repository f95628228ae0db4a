"""Entry points that run each data quality check and audit over a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.ingest.games import index_games
from hooplake.plans.queries import game_sides, staged_box_scores, staged_games
from hooplake.quality import coverage, play_by_play, reconciliation, vocabulary
from hooplake.quality.box_scores import quarantine_gamelogs
from hooplake.quality.checks import check_season_codes
from hooplake.schemas import BOX_KEY
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import Warehouse


def check_season_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the season code of each box score feed row with an unknown game type."""
    return check_season_codes(Feeds(spark, feed_dir).gamelogs).failing_rows


def validate_gamelogs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quarantine invalid box score rows and return one row per rule violation."""
    quarantined = quarantine_gamelogs(
        Warehouse.scratch(spark), Feeds(spark, feed_dir).gamelogs
    )
    return quarantined.select(*BOX_KEY, "rule")


def validate_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the event sequence anomalies for each game in the feed."""
    feeds = Feeds(spark, feed_dir)
    return play_by_play.count_sequence_anomalies(feeds.plays, feeds.gamelogs)


def play_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the events added, removed or changed by each game's latest refetch."""
    feeds = Feeds(spark, feed_dir)
    return play_by_play.refetch_changes(feeds.plays, feeds.play_refetches)


def action_type_catalog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List each action type and subtype in the staged plays, with its frequency and date range."""
    return vocabulary.action_types(staged_games(spark, feed_dir).rows())


def frequent_action_sequences(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find the frequent action type trigrams, which the possession rules must handle."""
    return vocabulary.frequent_sequences(staged_games(spark, feed_dir))


def reconcile_box_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each team's box score with the totals recomputed from play-by-play."""
    plays = staged_games(spark, feed_dir).rows()
    return reconciliation.compare_totals(staged_box_scores(spark, feed_dir), plays)


def reconcile_possessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each team's possession count per game with the estimate from its box score."""
    return reconciliation.compare_possessions(
        staged_box_scores(spark, feed_dir), staged_games(spark, feed_dir)
    )


def verify_game_sides(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check the home and away teams inferred from scores against the box score matchup text."""
    return reconciliation.compare_sides(
        game_sides(spark, feed_dir), Feeds(spark, feed_dir).gamelogs
    )


def season_code_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the games of each type retained by the daily load, the weekly load and staging."""
    feeds = Feeds(spark, feed_dir)
    return coverage.code_coverage(feeds.gamelogs, feeds.plays)


def audit_game_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find games with a mismatch between the lake listing and the game index."""
    feeds = Feeds(spark, feed_dir)
    return coverage.find_file_problems(index_games(feeds.gamelogs), feeds.lake_listing)


def rows_behind_high_water(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find the dates that need restaging because refetched rows predate the staged feeds' high-water marks."""
    feeds = Feeds(spark, feed_dir)
    play_game_ids = feeds.plays.select(F.col("gameid").alias("game_id")).distinct()
    games_with_plays = index_games(feeds.gamelogs).join(
        play_game_ids, "game_id", "left_semi"
    )
    late_box_scores = coverage.late_gamelogs(
        staged_box_scores(spark, feed_dir), feeds.gamelog_refetches
    )
    return late_box_scores.unionByName(
        coverage.late_plays(games_with_plays, feeds.play_refetches, feeds.gamelogs)
    )
