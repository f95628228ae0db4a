"""Column expressions for parsing a play-by-play event's clock, action type, score and points."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action types and home/visitor codes, exactly as they appear in the feed.
MADE_SHOT = "Made Shot"
MISSED_SHOT = "Missed Shot"
FREE_THROW = "Free Throw"
REBOUND = "Rebound"
TURNOVER = "Turnover"
FOUL = "Foul"
SUBSTITUTION = "Substitution"
BLOCK = "Block"
STEAL = "Steal"
HOME = "h"
VISITOR = "v"

# Description keywords that identify blocks, steals and misses.
BLOCK_KEYWORDS = ("BLOCK", "Block", "BLK")
STEAL_KEYWORDS = ("STEAL", "Steal", "STL")
MISS_KEYWORD = "MISS"

# Clutch time is under five minutes left in the fourth quarter.
CLUTCH_QUARTER = 4
CLUTCH_MINUTES = 5

# 1-based offsets of the minutes, seconds and hundredths in a clock string such as PT11M43.00S.
_CLOCK_OFFSETS = (3, 6, 9)
_LENIENT_CLOCK_PATTERN = r"(?s)\A..[0-9]{2}.[0-9]{2}.[0-9]{2}"
_STRICT_CLOCK_PATTERN = r"\APT[0-9]{2}M[0-9]{2}\.[0-9]{2}S\z"
_SCORE_PATTERN = r"\A[0-9]{1,4}\z"


def is_parseable_clock(clock: Column) -> Column:
    """Return whether the clock has digits in all six expected positions. Other characters are not validated."""
    return clock.rlike(_LENIENT_CLOCK_PATTERN)


def parse_clock_parts(clock: Column) -> list[Column]:
    """Parse the minutes, seconds and hundredths left in the period; all null if the clock is unparseable."""
    is_parseable = is_parseable_clock(clock)
    return [
        F.when(is_parseable, F.substring(clock, offset, 2).try_cast("int"))
        for offset in _CLOCK_OFFSETS
    ]


def parse_clock_hundredths_strict(clock: Column) -> Column:
    """Parse the time remaining in hundredths of a second; null unless the format is exactly PTmmMss.ccS."""
    minutes, seconds, hundredths = (
        F.substring(clock, offset, 2).try_cast("int") for offset in _CLOCK_OFFSETS
    )
    return F.when(
        clock.rlike(_STRICT_CLOCK_PATTERN), (minutes * 60 + seconds) * 100 + hundredths
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords (case-sensitive)."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def filled_action_type(action_type: Column, description: Column) -> Column:
    """Fill empty action types from the description. The feed leaves the type empty for blocks and steals."""
    inferred_type = (
        F.when(contains_any(description, BLOCK_KEYWORDS), BLOCK)
        .when(contains_any(description, STEAL_KEYWORDS), STEAL)
        .otherwise("")
    )
    return F.when(action_type == "", inferred_type).otherwise(action_type)


def is_shot(action_type: Column) -> Column:
    """Return whether the event is a field goal attempt."""
    return action_type.isin(MADE_SHOT, MISSED_SHOT)


def is_credited(identifier: Column) -> Column:
    """Return whether a team or player ID is non-null and non-zero. The feed uses 0 for unattributed events."""
    return identifier.isNotNull() & (identifier != 0)


def is_clutch_time(quarter: Column, minutes_left: Column) -> Column:
    """Return whether the event is in clutch time. Excludes overtime and ignores the score margin."""
    return (quarter == CLUTCH_QUARTER) & (minutes_left < CLUTCH_MINUTES)


def is_missed_free_throw(action_type: Column, description: Column) -> Column:
    """Detect a missed free throw from its description, since free throws have no result column."""
    return (action_type == FREE_THROW) & description.contains(MISS_KEYWORD)


def points(action_type: Column, shot_value: Column, description: Column) -> Column:
    """Return the points scored on the event, never null."""
    return (
        F.when(action_type == MADE_SHOT, F.coalesce(shot_value, F.lit(0)))
        .when(is_missed_free_throw(action_type, description), 0)
        .when(action_type == FREE_THROW, 1)
        .otherwise(0)
    )


def running_score(home: Column, away: Column) -> Column:
    """Parse an event's running score into a (home, away) struct; null if it is missing or malformed.

    Some games use '0' as a placeholder on non-scoring events, so 0-0 is treated as missing.
    """
    home_points = home.try_cast("bigint")
    away_points = away.try_cast("bigint")
    score = F.struct(home_points.alias("home"), away_points.alias("away"))
    is_well_formed = home.rlike(_SCORE_PATTERN) & away.rlike(_SCORE_PATTERN)
    return F.when(is_well_formed, F.when((home_points > 0) | (away_points > 0), score))
