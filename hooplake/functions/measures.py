"""Arithmetic helpers that keep null handling consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard estimate of the fraction of free throw attempts that end a possession.
FREE_THROW_WEIGHT = 0.44


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0. Unlike a cast, this maps null to 0."""
    return F.when(condition, 1).otherwise(0)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching the condition; 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def true_shooting(
    points: Column, field_goal_attempts: Column, free_throw_attempts: Column
) -> Column:
    """Compute true shooting percentage as a fraction: PTS / (2 * (FGA + 0.44 * FTA))."""
    return safe_divide(
        points, 2 * (field_goal_attempts + FREE_THROW_WEIGHT * free_throw_attempts)
    )


def win_loss_record(wins: Column, losses: Column) -> Column:
    """Format a win-loss record, such as '52-30'."""
    return F.concat_ws("-", wins, losses)


def rollup_level(detail_label: str) -> Column:
    """Label the grouping level of a (season, detail column) rollup as `detail_label`, 'season' or 'all'."""
    return (
        F.when(F.grouping_id() == 0, detail_label)
        .when(F.grouping_id() == 1, "season")
        .otherwise("all")
    )
