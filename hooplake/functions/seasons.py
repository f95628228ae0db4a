"""Helpers for game dates, season labels and the game types encoded in season codes."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR_SEASON = "regular_season"
POST_SEASON = "post_season"
SEASON_START_MONTH = 10

# First digit of a season code: 1 preseason, 2 and 6 regular season, 3 all-star, 4 playoff, 5 play-in.
KNOWN_GAME_TYPES = ("1", "2", "3", "4", "5", "6")
REGULAR_SEASON_GAME_TYPES = ("2", "6")
POST_SEASON_GAME_TYPES = ("4", "5")

# Game types accepted by the daily loads, the weekly load and box score staging, respectively.
DAILY_GAME_TYPES = ("2", "4", "5", "6")
WEEKLY_GAME_TYPES = ("2", "4", "6")
STAGED_GAME_TYPES = ("2", "4", "5")

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def real_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd; null for other formats and invalid calendar dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def season_label(day: Column) -> Column:
    """Derive a season label such as '2024-25' from the date alone, regardless of game type."""
    start_year = F.year(day) - (F.month(day) < SEASON_START_MONTH).cast("int")
    end_year_suffix = F.lpad(((start_year + 1) % 100).cast("string"), 2, "0")
    return F.concat(start_year.cast("string"), F.lit("-"), end_year_suffix)


def extract_game_type(code: Column) -> Column:
    """Extract the game type, the first character of a season code such as 22024."""
    return F.substring(code.cast("string"), 1, 1)


def season_type(code: Column) -> Column:
    """Map a season code to regular season or post-season; null for other game types."""
    game_type = extract_game_type(code)
    return F.when(game_type.isin(*REGULAR_SEASON_GAME_TYPES), REGULAR_SEASON).when(
        game_type.isin(*POST_SEASON_GAME_TYPES), POST_SEASON
    )


def is_in_date_range(
    text: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Return whether an ISO date string is in an inclusive range. Compares strings to allow predicate pushdown."""
    in_range = F.lit(True)
    if start_date:
        in_range &= text >= start_date.isoformat()
    if end_date:
        in_range &= text <= end_date.isoformat()
    return in_range


def season_start(day: date) -> date:
    """Return the start date of the season containing `day`."""
    return date(_season_start_year(day), SEASON_START_MONTH, 1)


def season_of(day: date) -> str:
    """Return the season label for a Python date, such as a job parameter. Mirrors `season_label`."""
    return f"{_season_start_year(day)}-{(_season_start_year(day) + 1) % 100:02d}"


def is_later_season(label: str, day: date) -> bool:
    """Return whether the season identified by `label` starts after `day`."""
    return int(label.partition("-")[0]) > _season_start_year(day)


def day_before(day: date) -> date:
    """Return the previous day, which is the game date loaded by a daily run on `day`."""
    return day - timedelta(days=1)


def _season_start_year(day: date) -> int:
    return day.year - (day.month < SEASON_START_MONTH)
