"""Staging models: rename and cast raw columns to the warehouse schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions import events
from hooplake.functions.seasons import STAGED_GAME_TYPES, extract_game_type, real_date
from hooplake.ingest.games import filter_accepted_gamelogs, index_games, plan_files
from hooplake.operators.sequences import Sequences
from hooplake.operators.versions import deduplicate_by_key
from hooplake.schemas import BOX_KEY, EVENT_ORDER, STAGED_GAMELOGS, STAGED_PLAYS

# Maps play-by-play feed columns to their staged names. Unlisted columns are not renamed.
PLAY_COLUMN_RENAMES = {
    "gameid": "game_id",
    "actionnumber": "action_number",
    "period": "quarter",
    "teamid": "team_id",
    "teamtricode": "team_tricode",
    "personid": "player_id",
    "playernamei": "player_name_shortened",
    "shotdistance": "shot_distance",
    "shotresult": "shot_result",
    "isfieldgoal": "is_fg",
    "scorehome": "score_home",
    "scoreaway": "score_away",
    "shotvalue": "shot_value",
    "actionid": "action_id",
    "season": "season_id",
}

# `miliseconds_left` holds hundredths of a second; the name and spelling are kept for existing consumers.
CLOCK_COLUMNS = ("minutes_left", "seconds_left", "miliseconds_left")

_BOX_STRING_COLUMNS = ("team_abbreviation", "team_name", "matchup", "wl")


def stage_gamelogs(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Stage box scores that include their partition columns.

    The season code becomes `orig_season_id` and the `season` partition column becomes `season_id`.
    `extra_cols` lists additional columns to pass through.
    """
    season_code = F.col("season_id")
    game_date = F.col("game_date")
    valid_rows = raw.filter(
        extract_game_type(season_code).isin(*STAGED_GAME_TYPES)
        & real_date(game_date).isNotNull()
    )
    staged_columns = {
        "orig_season_id": season_code,
        "season_id": F.col("season"),
        "game_date": game_date.try_cast("date"),
    }
    staged_columns |= {
        name: F.when(F.col(name) != "", F.col(name)) for name in _BOX_STRING_COLUMNS
    }
    return valid_rows.withColumns(staged_columns).select(*STAGED_GAMELOGS, *extra_cols)


def stage_gamelog_feed(gamelogs: DataFrame) -> DataFrame:
    """Stage box scores directly from the feed, producing the same rows as ingesting and then staging them."""
    return deduplicate_by_key(
        stage_gamelogs(filter_accepted_gamelogs(gamelogs, STAGED_GAME_TYPES)), BOX_KEY
    )


def stage_archive(archived: DataFrame) -> DataFrame:
    """Stage archived box scores. The partition path sets season and type, even if the season code or date differs."""
    return stage_gamelogs(
        archived.withColumnsRenamed(
            {"partition_0": "season", "partition_1": "season_type"}
        )
    )


def gamelog_history(staged: DataFrame, archived: DataFrame) -> DataFrame:
    """Union staged and archived box scores, tagged by `source`. The feed takes precedence for keys in both."""
    valid_archived = stage_archive(archived).dropna(subset=list(BOX_KEY)).distinct()
    archive_only = valid_archived.join(
        staged.select(*BOX_KEY), list(BOX_KEY), "left_anti"
    )
    return staged.withColumn("source", F.lit("feed")).unionByName(
        archive_only.withColumn("source", F.lit("archive"))
    )


def with_staged_play_columns(plays: DataFrame) -> DataFrame:
    """Rename the feed's columns, parse the clock and fill in the action type for blocks and steals."""
    derived_columns = dict(zip(CLOCK_COLUMNS, events.parse_clock_parts(F.col("clock"))))
    derived_columns["action_type"] = events.filled_action_type(
        F.col("actiontype"), F.col("description")
    )
    return plays.withColumns(derived_columns).withColumnsRenamed(PLAY_COLUMN_RENAMES)


def stage_plays(raw: DataFrame) -> DataFrame:
    """Stage events that include their partition columns. Empty strings, nulls and zeros remain distinct."""
    return with_staged_play_columns(raw).select(*STAGED_PLAYS)


def malformed_clocks(raw: DataFrame) -> DataFrame:
    """Return raw events whose clock can't be parsed and is therefore staged as nulls."""
    malformed = raw.filter(~events.is_parseable_clock(F.col("clock")))
    return malformed.select("gameid", "actionnumber", "actionid", "game_date", "clock")


def staged_game_index(gamelogs: DataFrame) -> DataFrame:
    """Return the date, season and season type used to stage each accepted game's events."""
    return (
        index_games(gamelogs)
        .withColumnRenamed("season", "season_id")
        .drop("orig_season_id")
    )


def with_points(plays: DataFrame) -> DataFrame:
    """Add the per-event `points` column that reports expect on staged plays."""
    points = events.points(
        F.col("action_type"), F.col("shot_value"), F.col("description")
    )
    return plays.withColumn("points", points)


def sequence_by_game(plays: DataFrame, superset: DataFrame | None = None) -> Sequences:
    """Order staged plays within each game. `points` is added first to avoid shuffling descriptions."""
    return Sequences.of(with_points(plays), ["game_id"], EVENT_ORDER, superset=superset)


def sequence_by_file_and_game(plays: DataFrame) -> Sequences:
    """Like `sequence_by_game`, but distribute each date's games across one task per output file.

    Per-event results can then be written to date partitions without a second shuffle. A single count by date and
    game both sizes the files and detects games that are too large for one task.
    """
    file_plan = plan_files(
        plays.groupBy("game_date", "game_id").agg(F.count("*").alias("events"))
    )
    plays_with_file = (
        with_points(plays)
        .join(file_plan.dates, "game_date")
        .withColumn("file", file_plan.file_of("game_id"))
    )
    return file_plan.games_by_file(plays_with_file, "game_id", EVENT_ORDER)


def stage_play_feed(
    gamelogs: DataFrame, plays: DataFrame, where: Column | None = None
) -> Sequences:
    """Apply `sequence_by_game` directly to the feeds, using one shuffle to deduplicate, join game dates and sort.

    `where` filters events on their staged columns before that shuffle.
    """
    renamed = with_staged_play_columns(plays)
    filtered = renamed if where is None else renamed.filter(where)
    return (
        sequence_by_game(filtered, renamed).distinct().join(staged_game_index(gamelogs))
    )
