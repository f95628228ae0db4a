"""Possession-level records and team efficiency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import is_credited
from hooplake.functions.measures import safe_divide, sum_if
from hooplake.operators.sequences import Sequences
from hooplake.plans.possessions import flag_events
from hooplake.schemas import EVENT_ORDER, SEASON

POSSESSION_LOG_COLUMNS = (
    "game_id",
    "possession_no",
    "team_id",
    "location",
    "quarter",
    "is_clutch",
    "start_action_number",
    "end_action_number",
    "end_type",
    "events",
    "points",
)


def build_possessions(games: Sequences) -> DataFrame:
    """Return one row per possession with `POSSESSION_LOG_COLUMNS`, season columns, `origin` and `has_second_chance`.

    A possession runs through the next possession-ending event and is attributed to that event's side. Only
    that side's points are counted. Events after a game's last possession-ending event are excluded.
    """
    end_flag = F.col("is_possession_end")
    with_end_counts = (
        flag_events(games, "points", *SEASON).with_running_sums(ended=end_flag).rows()
    )
    events = with_end_counts.withColumn("possession_no", F.col("ended") - end_flag + 1)

    # The side in possession is only known from the final event, so pre-aggregate by side.
    possession_key = ("game_id", "possession_no", *SEASON)
    end_event = F.struct(
        "action_number", "team_id", "location", "quarter", "is_clutch", "action_type"
    )
    side_totals = events.groupBy(*possession_key, "location").agg(
        F.min(F.struct(*EVENT_ORDER, "prev_action_type")).alias("opening"),
        F.max(F.when(end_flag == 1, end_event)).alias("closing"),
        F.count("*").alias("events"),
        F.sum("points").alias("points"),
        F.max("is_oreb").alias("is_oreb"),
    )
    possession_totals = side_totals.groupBy(*possession_key).agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.sum("events").alias("events"),
        sum_if(F.col("closing.location").isNotNull(), F.col("points")).alias("points"),
        (F.max("is_oreb") == 1).alias("has_second_chance"),
    )
    return possession_totals.filter(F.col("closing").isNotNull()).selectExpr(
        *possession_key,
        "closing.team_id",
        "closing.location",
        "closing.quarter",
        "closing.is_clutch",
        "opening.action_number AS start_action_number",
        "closing.action_number AS end_action_number",
        "closing.action_type AS end_type",
        "events",
        "points",
        "if(possession_no = 1, 'Start', opening.prev_action_type) AS origin",
        "has_second_chance",
    )


def compute_scoring_by_origin(possessions: DataFrame) -> DataFrame:
    """Aggregate each team's total and second-chance scoring by how the previous possession ended."""
    has_second_chance = F.col("has_second_chance")
    by_origin = possessions.filter(is_credited(F.col("team_id"))).groupBy(
        "season_id", "team_id", "origin"
    )
    return by_origin.agg(
        F.count("*").alias("possessions"),
        F.sum("points").alias("points"),
        F.avg("points").alias("points_per_possession"),
        F.count_if(has_second_chance).alias("second_chances"),
        sum_if(has_second_chance, F.col("points")).alias("second_chance_points"),
    )


def compute_efficiency_ratings(games: Sequences) -> DataFrame:
    """Compute each team's points scored and allowed per 100 play-by-play possessions, per season and season type."""

    def aggregate_by_team(events: DataFrame) -> DataFrame:
        by_team = events.filter(is_credited(F.col("team_id"))).groupBy(
            "game_id", *SEASON, "team_id"
        )
        return by_team.agg(
            F.sum("is_possession_end").alias("possessions"),
            F.sum("points").alias("points"),
        )

    team_games = (
        flag_events(games, "points", *SEASON)
        .transform(aggregate_by_team)
        .ordered_by("team_id")
    )
    with_game_totals = team_games.with_totals(
        game_possessions=F.sum("possessions"), game_points=F.sum("points")
    ).rows()
    season_totals = with_game_totals.groupBy(*SEASON, "team_id").agg(
        F.count("*").alias("games"),
        F.sum("possessions").alias("possessions"),
        F.sum("points").alias("points"),
        F.sum(F.col("game_possessions") - F.col("possessions")).alias(
            "opp_possessions"
        ),
        F.sum(F.col("game_points") - F.col("points")).alias("opp_points"),
    )
    off_rating = safe_divide(100.0 * F.col("points"), F.col("possessions"))
    def_rating = safe_divide(100.0 * F.col("opp_points"), F.col("opp_possessions"))
    return season_totals.withColumns(
        {
            "off_rating": off_rating,
            "def_rating": def_rating,
            "net_rating": off_rating - def_rating,
            "possessions_per_game": F.col("possessions") / F.col("games"),
        }
    )
