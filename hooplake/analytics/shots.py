"""Shot charts, shot distance quantiles and passer-to-scorer assist counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import MADE_SHOT, is_credited, is_shot
from hooplake.operators.joins import materialize_lookup
from hooplake.schemas import FEED_EVENT_KEY
from hooplake.session import materialize

# Court coordinates are in tenths of a foot, so a grid cell is 5 x 5 feet.
CELL_SIZE = 50

DISTANCE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# An assisted shot's description has a suffix such as "(Surname 3 AST)".
_ASSIST_PATTERN = r"\(([^()]+) [0-9]+ AST\)\z"


def is_team_shot() -> Column:
    """Return whether a staged event is a field goal attempt credited to a team."""
    return is_shot(F.col("action_type")) & is_credited(F.col("team_id"))


def build_shot_chart(plays: DataFrame) -> DataFrame:
    """Aggregate attempts and FG% by season, team and court cell, with the league FG% for each cell."""
    team_key = ["season_id", "team_id"]
    cell_key = ["season_id", "cell_x", "cell_y"]
    shots = plays.filter(is_team_shot()).dropna(subset=["xlegacy", "ylegacy"])
    binned = shots.groupBy(
        *team_key,
        _cell_index("xlegacy").alias("cell_x"),
        _cell_index("ylegacy").alias("cell_y"),
    )
    is_made = F.col("action_type") == MADE_SHOT
    chart = materialize(
        binned.agg(F.count("*").alias("attempts"), F.count_if(is_made).alias("makes"))
    )

    # Aggregate and join instead of windowing to avoid skew: every team shoots from the cell under the basket.
    league_averages = chart.groupBy(cell_key).agg(
        (F.sum("makes") / F.sum("attempts")).alias("league_fg_pct")
    )
    team_totals = chart.groupBy(team_key).agg(F.sum("attempts").alias("team_attempts"))
    joined = chart.join(materialize_lookup(league_averages), cell_key).join(
        materialize_lookup(team_totals), team_key
    )
    return joined.selectExpr(
        *chart.columns,
        "makes / attempts AS fg_pct",
        "league_fg_pct",
        "attempts / team_attempts AS attempt_share",
    )


def estimate_distance_quantiles(plays: DataFrame) -> DataFrame:
    """Compute approximate shot distance quantiles per season and team, using mergeable sketches."""
    shots = plays.filter(is_team_shot() & F.col("shot_distance").isNotNull())
    quantiles = F.percentile_approx(
        "shot_distance", list(DISTANCE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return shots.groupBy("season_id", "team_id").agg(
        F.count("*").alias("shots"),
        *(quantiles[i].alias(name) for i, name in enumerate(DISTANCE_QUANTILES)),
    )


def count_assists(plays: DataFrame) -> DataFrame:
    """Count assists per team, passer and scorer from the raw play-by-play feed.

    Descriptions identify the passer by surname only, so the name is matched against the scorer's teammates
    in that game. Shots with no match or an ambiguous match are skipped.
    """
    player_events = plays.filter(
        is_credited(F.col("teamid")) & is_credited(F.col("personid"))
    )
    name_key = ["gameid", "teamid", "playername"]
    name_lookup = player_events.groupBy(name_key).agg(
        F.count_distinct("personid").alias("bearers"),
        F.min("personid").alias("lowest_id"),
        F.max("personid").alias("highest_id"),
    )

    assisted_shots = player_events.filter(
        (F.col("actiontype") == MADE_SHOT) & F.col("description").endswith(" AST)")
    )
    passer_name = F.regexp_extract("description", _ASSIST_PATTERN, 1).alias(
        "playername"
    )
    assists = assisted_shots.select(
        *FEED_EVENT_KEY, "teamid", passer_name, "personid", "shotvalue"
    ).distinct()
    per_game = assists.filter(F.col("playername") != "").groupBy(
        *name_key, F.col("personid").alias("scorer_id")
    )
    game_totals = per_game.agg(
        F.count("*").alias("assists"), F.zeroifnull(F.sum("shotvalue")).alias("points")
    )

    candidate_ids = F.array_except(
        F.array("lowest_id", "highest_id"), F.array("scorer_id")
    )
    resolved = game_totals.join(name_lookup, name_key).filter(
        (F.col("bearers") <= 2) & (F.size(candidate_ids) == 1)
    )
    return resolved.groupBy(
        "teamid", F.get(candidate_ids, 0).alias("passer_id"), "scorer_id"
    ).agg(
        F.sum("assists").alias("assists"),
        F.sum("points").alias("points"),
        F.count_distinct("gameid").alias("games"),
    )


def _cell_index(coord_col: str) -> Column:
    """Floor-divide a coordinate column by the cell size, using exact integer arithmetic."""
    return F.expr(
        f"{coord_col} div {CELL_SIZE} - if({coord_col} % {CELL_SIZE} < 0, 1, 0)"
    )
