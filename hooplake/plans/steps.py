"""Individual transformation steps of the models, each run over a full feed directory.

They expose intermediate values that the stored models omit, which helps when debugging an unexpected flag or rank.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.measures import win_loss_record
from hooplake.ingest.gamelogs import ingest_date_range
from hooplake.ingest.games import filter_accepted_gamelogs, index_games
from hooplake.ingest.plays import upsert_games
from hooplake.plans import builds, payments, possessions, staging, standings
from hooplake.plans.queries import (
    SEASON_ID,
    SEASON_TYPE,
    game_sides,
    staged_box_scores,
    staged_games,
)
from hooplake.schemas import BOX_KEY, EVENT_KEY, SEASON, STAGED_PLAYS
from hooplake.sources.feeds import Feeds
from hooplake.sources.incremental import high_water_mark
from hooplake.sources.warehouse import (
    GOLD,
    RAW,
    RAW_GAMELOGS,
    STAGED_GAMELOGS,
    Warehouse,
)

# The latest game date ingested before the first of two incremental builds.
FIRST_BUILD_THROUGH = date(2025, 12, 25)

# Fallback high-water mark for an empty table, for consumers that need a non-null date.
DEFAULT_HIGH_WATER_MARK = date(1900, 1, 1)


def project_gamelogs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Project the box scores to the staging schema without writing them."""
    return staged_box_scores(spark, feed_dir)


def cast_partition_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the typed partition values of each staged box score."""
    return staged_box_scores(spark, feed_dir).select(*BOX_KEY, *SEASON, "game_date")


def project_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Project the events to the staging schema without writing them."""
    return staged_games(spark, feed_dir).rows().select(*STAGED_PLAYS)


def parse_clock(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse each event's clock into minutes, seconds and hundredths."""
    return (
        staged_games(spark, feed_dir).rows().select(*EVENT_KEY, *staging.CLOCK_COLUMNS)
    )


def backfill_action_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each event's action type, with blocks and steals backfilled from the description."""
    return staged_games(spark, feed_dir).rows().select(*EVENT_KEY, "action_type")


def filter_scoring_rows(
    spark: SparkSession, feed_dir: str, score: str = "score_home"
) -> DataFrame:
    """Return the events with a value in the given score column, used to infer the home or away team."""
    return (
        staged_games(spark, feed_dir, possessions.has_score(score))
        .rows()
        .select(*EVENT_KEY, "team_id", score)
    )


def infer_home_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Infer each game's home team."""
    return game_sides(spark, feed_dir).select("game_id", "home_team_id")


def infer_away_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Infer each game's away team."""
    return game_sides(spark, feed_dir).select("game_id", "away_team_id")


def distinct_game_sides(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one row per game and side (home or away) whose team could be inferred."""
    sides = game_sides(spark, feed_dir).toDF("game_id", "home", "away")
    return sides.unpivot("game_id", ["home", "away"], "side", "team_id").dropna()


def join_home_away(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each event with its game's home and away team."""
    return _select_flagged_events(spark, feed_dir, "home_team_id", "away_team_id")


def resolve_team_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each event's team, derived from its location when the feed credits no team."""
    return _select_flagged_events(spark, feed_dir, "location", "team_id")


def lag_context(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For each event, return the previous event's location, action type and team tricode."""
    return _select_flagged_events(
        spark, feed_dir, "prev_location", "prev_action_type", "prev_team_tricode"
    )


def lead_context(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For each event, return the next event's action type, location and offensive rebound flag."""
    return _select_flagged_events(
        spark, feed_dir, "is_next_action_oreb", "next_action_type", "next_location"
    )


def lead2_context(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For each event, return the action type and location of the event two rows ahead."""
    return _select_flagged_events(
        spark, feed_dir, "next_next_action_type", "next_next_location"
    )


def is_ft_made(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return 0 for each missed free throw and 1 for all other events."""
    return (
        staged_games(spark, feed_dir)
        .rows()
        .select(*EVENT_KEY, possessions.is_ft_made().alias("is_ft_made"))
    )


def is_oreb(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flag the events that are offensive rebounds."""
    return _select_flagged_events(spark, feed_dir, "is_oreb")


def is_home_team(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flag the events that belong to the home team."""
    return _select_flagged_events(spark, feed_dir, "is_home_team")


def is_clutch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flag the events that occur in clutch time."""
    return _select_flagged_events(
        spark, feed_dir, "quarter", "minutes_left", "is_clutch"
    )


def is_possession_end(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flag the events that end a possession."""
    return _select_flagged_events(spark, feed_dir, "action_type", "is_possession_end")


def win_loss_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count each team's wins and losses per season and season type."""
    return standings.team_records(staged_box_scores(spark, feed_dir))


def rank_by_wins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return `win_loss_counts` with each team's rank by wins."""
    return standings.ranked_records(staged_box_scores(spark, feed_dir))


def wl_record(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return `win_loss_counts` with the win-loss record formatted as a string."""
    record = win_loss_record(F.col("wins"), F.col("losses"))
    return win_loss_counts(spark, feed_dir).withColumn("wl_record", record)


def sort_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the standings for all seasons, sorted by season, rank and season type."""
    return standings.all_seasons_overview(_build_standings(spark, feed_dir))


def filter_season_slice(
    spark: SparkSession,
    feed_dir: str,
    season_id: str = SEASON_ID,
    season_type: str = SEASON_TYPE,
) -> DataFrame:
    """Filter the standings to one season and season type."""
    return standings.filter_season(
        _build_standings(spark, feed_dir), season_id, season_type
    )


def sort_by_rank(
    spark: SparkSession,
    feed_dir: str,
    season_id: str = SEASON_ID,
    season_type: str = SEASON_TYPE,
) -> DataFrame:
    """Return `filter_season_slice` sorted by rank."""
    return standings.season_overview(
        _build_standings(spark, feed_dir), season_id, season_type
    )


def distinct_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the distinct payment methods."""
    return payments.distinct_methods(Feeds(spark, feed_dir).payments)


def sum_by_group(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the payment count and total amount per method."""
    return payments.method_totals(Feeds(spark, feed_dir).payments)


def dynamic_pivot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pivot the payment summary to one column per method."""
    return payments.pivot_summary(Feeds(spark, feed_dir).payments)


def max_high_water(
    spark: SparkSession, feed_dir: str, column: str = "game_date"
) -> DataFrame:
    """Compute a staged box score column's high-water mark as the builds do; null if the table is empty."""
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_gamelogs(warehouse, Feeds(spark, feed_dir).gamelogs)
    max_value = high_water_mark(warehouse.table(STAGED_GAMELOGS), column=column)
    return spark.range(0, 1, numPartitions=1).select(
        F.lit(max_value).cast(STAGED_GAMELOGS.columns[column]).alias("mark")
    )


def default_high_water(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return `max_high_water`, falling back to `DEFAULT_HIGH_WATER_MARK` when it is null."""
    return max_high_water(spark, feed_dir).select(
        F.coalesce("mark", F.lit(DEFAULT_HIGH_WATER_MARK)).alias("mark")
    )


def filter_since_high_water(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the distinct refetched box scores that a build starting at the staged high-water mark would read."""
    refetches = filter_accepted_gamelogs(
        Feeds(spark, feed_dir).gamelog_refetches
    ).distinct()
    return builds.filter_from_date(
        refetches, max_high_water(spark, feed_dir).first().mark
    )


def scan_catalog_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the staged box scores by catalog table name, as a SQL user would."""
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_gamelogs(warehouse, Feeds(spark, feed_dir).gamelogs)
    return spark.table(warehouse.table(STAGED_GAMELOGS).name).drop("fetched_at")


def materialize_view(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Create a catalog view that exposes the season partition of each ingested box score."""
    warehouse = Warehouse.scratch(spark)
    ingest_date_range(warehouse, Feeds(spark, feed_dir).gamelogs)
    return warehouse.create_view(
        RAW, "gamelog_seasons", "SELECT season AS partition_0 FROM source", RAW_GAMELOGS
    )


def materialize_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write `win_loss_counts` to a catalog table and read it back."""
    return Warehouse.scratch(spark).save(
        GOLD, "team_records", win_loss_counts(spark, feed_dir)
    )


def incremental_overwrite(
    spark: SparkSession, feed_dir: str, through: date = FIRST_BUILD_THROUGH
) -> DataFrame:
    """Stage the box scores in two incremental builds: dates up to and including `through`, then the rest."""
    gamelogs = Feeds(spark, feed_dir).gamelogs
    warehouse = Warehouse.scratch(spark)
    ingest_date_range(warehouse, gamelogs, last=through)
    builds.build_staged_gamelogs(warehouse)
    ingest_date_range(warehouse, gamelogs, first=through)
    return builds.build_staged_gamelogs(warehouse)


def incremental_append(
    spark: SparkSession, feed_dir: str, through: date = FIRST_BUILD_THROUGH
) -> DataFrame:
    """Stage the plays in two incremental builds: games up to and including `through`, then the rest."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    games = index_games(feeds.gamelogs)
    in_first_batch = F.col("game_date") <= through.isoformat()
    upsert_games(warehouse, feeds.plays, games.filter(in_first_batch))
    builds.build_staged_plays(warehouse)
    upsert_games(warehouse, feeds.plays, games.filter(~in_first_batch))
    return builds.build_staged_plays(warehouse)


def _select_flagged_events(
    spark: SparkSession, feed_dir: str, *columns: str
) -> DataFrame:
    return (
        possessions.flag_events(staged_games(spark, feed_dir))
        .rows()
        .select(*EVENT_KEY, *columns)
    )


def _build_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return standings.season_standings(staged_box_scores(spark, feed_dir))
