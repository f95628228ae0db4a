"""Validation rules that a box score row must pass to be trusted in the standings."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.seasons import real_date
from hooplake.operators.versions import deduplicate_by_key
from hooplake.plans.standings import LOSS, WIN
from hooplake.schemas import BOX_KEY
from hooplake.sources.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)


def find_rule_violations(gamelogs: DataFrame) -> DataFrame:
    """Return each deduplicated feed row once per `rule` it violates. Null comparisons are not violations."""
    deduped = deduplicate_by_key(gamelogs, BOX_KEY)
    failed_rules = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in _violation_conditions().items()))
    )
    return deduped.join(_opponents(deduped), list(BOX_KEY), "left").select(
        *deduped.columns, F.explode(failed_rules).alias("rule")
    )


def quarantine_gamelogs(warehouse: Warehouse, gamelogs: DataFrame) -> DataFrame:
    """Write rule violations to the `quarantined_gamelogs` audit table and log the failure count per rule."""
    quarantined = warehouse.save(
        AUDIT, "quarantined_gamelogs", find_rule_violations(gamelogs)
    )
    for rule, failure_count in sorted(failures_per_rule(quarantined).items()):
        log.warning("%d box score rows break the %s rule", failure_count, rule)
    return quarantined


def failures_per_rule(quarantined: DataFrame) -> dict[str, int]:
    """Count the failing rows per rule, omitting rules with no failures."""
    return dict(quarantined.groupBy("rule").count().collect())


def _opponents(gamelogs: DataFrame) -> DataFrame:
    """Return each team's `opponent` in two-team games. Keyed by game and team to avoid join skew on a hot game id."""
    team = F.struct("team_id", "pts", "game_date")
    games = gamelogs.groupBy("game_id").agg(
        F.count("*").alias("teams"),
        F.min(team).alias("lower"),
        F.max(team).alias("higher"),
    )
    lower, higher = F.col("lower"), F.col("higher")
    opponents = F.create_map(lower.team_id, higher, higher.team_id, lower)
    return games.select(
        "game_id",
        F.explode(F.when(F.col("teams") == 2, opponents)).alias("team_id", "opponent"),
    )


def _violation_conditions() -> dict[str, Column]:
    # Cast to decimal so that an extreme count fails its rule instead of overflowing.
    fgm, oreb = (F.col(name).cast("decimal(20, 0)") for name in ("fgm", "oreb"))
    pts = F.col("pts")
    result = F.col("wl")
    opponent = F.col("opponent")
    invalid_win = (result == WIN) & (pts <= opponent.pts)
    invalid_loss = (result == LOSS) & (pts >= opponent.pts)
    return {
        "date": real_date(F.col("game_date")).isNull(),
        "points": pts != 2 * fgm + F.col("fg3m") + F.col("ftm"),
        "rebounds": F.col("reb") != oreb + F.col("dreb"),
        "attempts": F.expr("fgm > fga OR fg3m > fg3a OR ftm > fta"),
        "result": ~result.isin(WIN, LOSS),
        "unpaired": opponent.isNull(),
        "winner": invalid_win | invalid_loss,
        "split_date": F.col("game_date") != opponent.game_date,
    }
