"""Completeness audits for the games, files and late-arriving data that loads and incremental builds miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions import seasons
from hooplake.ingest.games import filter_accepted_gamelogs, index_games
from hooplake.schemas import BOX_KEY, FEED_EVENT_KEY
from hooplake.sources.listing import filter_data_files, game_key


def code_coverage(gamelogs: DataFrame, plays: DataFrame) -> DataFrame:
    """Count the total games and the games retained by each stage, per season and game type."""
    season = seasons.season_label(seasons.real_date(F.col("game_date"))).alias("season")
    games = gamelogs.select(
        "game_id", season, seasons.extract_game_type(F.col("season_id")).alias("code")
    ).distinct()
    with_events = games.join(
        plays.select("gameid").distinct(), F.col("game_id") == F.col("gameid"), "left"
    )
    game_counts = with_events.groupBy("season", "code").agg(
        F.count("*").alias("games"), F.count("gameid").alias("games_with_events")
    )

    def retained_count(count_col: str, game_types: Sequence[str]) -> Column:
        return F.when(
            F.col("season").isNotNull() & F.col("code").isin(*game_types),
            F.col(count_col),
        ).otherwise(0)

    return game_counts.withColumns(
        {
            "daily_play_games": retained_count(
                "games_with_events", seasons.DAILY_GAME_TYPES
            ),
            "weekly_play_games": retained_count(
                "games_with_events", seasons.WEEKLY_GAME_TYPES
            ),
            "staged_box_games": retained_count("games", seasons.STAGED_GAME_TYPES),
        }
    )


def find_file_problems(games: DataFrame, listing: DataFrame) -> DataFrame:
    """Find games whose play-by-play file is missing, misplaced or duplicated, and files for unknown games."""
    expected = games.select("game_id", game_key().alias("expected_key"))
    # Match files on the full object key, which is unique, and aggregate them before joining on game_id.
    files = filter_data_files(listing).join(
        expected.drop("game_id"), F.col("object_key") == F.col("expected_key"), "left"
    )
    has_expected_key = F.col("expected_key").isNotNull()
    file_stats = files.groupBy("game_id").agg(
        F.count("*").alias("files"),
        F.bool_or(has_expected_key).alias("is_in_place"),
        F.min(F.when(~has_expected_key, F.col("object_key"))).alias("stray_key"),
    )
    per_game = expected.join(file_stats, "game_id", "full").fillna({"files": 0})
    problem = (
        F.when(F.col("expected_key").isNull(), "unknown")
        .when(F.col("files") == 0, "missing")
        .when(~F.col("is_in_place"), "misfiled")
        .when(F.col("files") > 1, "doubled")
    )
    classified = per_game.select(
        "game_id", problem.alias("problem"), "expected_key", "files", "stray_key"
    )
    return classified.filter(F.col("problem").isNotNull())


def late_gamelogs(staged: DataFrame, refetches: DataFrame) -> DataFrame:
    """Summarize refetched box scores dated before the high-water mark, which an incremental build would miss."""
    accepted = filter_accepted_gamelogs(refetches, seasons.STAGED_GAME_TYPES)
    per_game = (
        accepted.select(*BOX_KEY, "game_date")
        .distinct()
        .groupBy("game_id", "game_date")
        .count()
    )
    return _filter_late_arrivals("gamelogs", staged, per_game)


def late_plays(
    staged: DataFrame, refetches: DataFrame, gamelogs: DataFrame
) -> DataFrame:
    """Summarize refetched events dated before the high-water mark, which an incremental build would miss."""
    per_game = (
        refetches.select(*FEED_EVENT_KEY)
        .distinct()
        .groupBy(F.col("gameid").alias("game_id"))
        .count()
    )
    return _filter_late_arrivals(
        "plays", staged, per_game.join(index_games(gamelogs), "game_id")
    )


def _filter_late_arrivals(
    source: str, staged: DataFrame, per_game: DataFrame
) -> DataFrame:
    game_date = F.col("game_date").try_cast("date")
    per_day = per_game.groupBy(game_date.alias("game_date")).agg(
        F.count("*").alias("games"), F.sum("count").alias("late_rows")
    )
    with_high_water_mark = per_day.withColumn(
        "mark", staged.agg(F.max(game_date)).scalar()
    )
    return with_high_water_mark.filter(F.col("game_date") < F.col("mark")).select(
        F.lit(source).alias("source"),
        "game_date",
        "mark",
        F.datediff("mark", "game_date").alias("days_behind"),
        "games",
        "late_rows",
    )
