"""Aggregate expressions that compute box score stats from staged plays with a `points` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hooplake.functions import events

BOX_SCORE_STATS = (
    "pts",
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "reb",
    "stl",
    "blk",
    "tov",
    "pf",
)


def box_score_aggregates(*stats: str) -> list[Column]:
    """Return an aggregate expression for each requested stat in `BOX_SCORE_STATS`, aliased to its name."""
    action = F.col("action_type")
    is_three = F.col("shot_value") == 3
    conditions = {
        "fgm": action == events.MADE_SHOT,
        "fga": events.is_shot(action),
        "fg3m": (action == events.MADE_SHOT) & is_three,
        "fg3a": events.is_shot(action) & is_three,
        "ftm": (action == events.FREE_THROW) & (F.col("points") > 0),
        "fta": action == events.FREE_THROW,
        "reb": action == events.REBOUND,
        "stl": action == events.STEAL,
        "blk": action == events.BLOCK,
        "tov": action == events.TURNOVER,
        "pf": action == events.FOUL,
    }
    return [
        (F.sum("points") if stat == "pts" else F.count_if(conditions[stat])).alias(stat)
        for stat in stats
    ]
