"""Home/away predicates on a box score's matchup string: `AAA vs. BBB` is home, `AAA @ BBB` is away."""

from pyspark.sql import Column


def is_listed_at_home(matchup: Column) -> Column:
    """Return whether the row's team is listed as the home team; false if the matchup is null."""
    return matchup.contains(" vs. ").eqNullSafe(True)


def is_listed_away(matchup: Column) -> Column:
    """Return whether the row's team is listed as the away team; false if the matchup is null."""
    return matchup.contains(" @ ").eqNullSafe(True)
