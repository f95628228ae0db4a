"""The payment summary: totals per payment method, with a pivot column for each method found in the data.

Payments are aggregated once and only the totals are pivoted, so the cost per payment doesn't grow with the
number of methods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.sql_text import quote_identifier, quote_literal
from hooplake.sources.warehouse import GOLD, RAW_PAYMENTS, Warehouse

SUMMARY_VIEW = "payment_summary"

# Allow any payment method in the view's column names, including methods that differ only in case or look like
# a SQL variable reference.
_VIEW_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variable.substitute": "false",
}


def method_totals(payments: DataFrame) -> DataFrame:
    """Count and sum payments per method, including the null method. Also supports streaming DataFrames."""
    return payments.groupBy("payment_method").agg(
        F.count("*").alias("payments"), F.sum("payment_amount").alias("total_payment")
    )


def distinct_methods(payments: DataFrame) -> DataFrame:
    """Return the distinct payment methods, including null."""
    return payments.select("payment_method").distinct()


def payment_methods(payments: DataFrame) -> list[str]:
    """Return the non-null methods in code point order. Like `pivot`, raise if they exceed `pivotMaxValues`."""
    max_values = int(payments.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    method_rows = distinct_methods(payments).dropna().take(max_values + 1)
    if len(method_rows) > max_values:
        raise ValueError(
            f"More than {max_values} payment methods; raise spark.sql.pivotMaxValues to allow them"
        )
    return sorted(row.payment_method for row in method_rows)


def pivot_summary(payments: DataFrame) -> DataFrame:
    """Return one row per method. Each pivot column holds the total on its method's row and null elsewhere."""
    pivot_columns = (
        F.expr(_pivot_column_sql(method)).alias(_column_name(method))
        for method in payment_methods(payments)
    )
    return method_totals(payments).select(
        "payment_method", "total_payment", *pivot_columns
    )


def publish_summary(warehouse: Warehouse) -> DataFrame:
    """Publish the `pivot_summary` of the raw payments as a persistent view. New methods require a rebuild."""
    query = _summary_sql(payment_methods(warehouse.table(RAW_PAYMENTS).read()))
    return warehouse.create_view(
        GOLD, SUMMARY_VIEW, query, RAW_PAYMENTS, _VIEW_SETTINGS
    )


def unpivot_summary(summary: DataFrame) -> DataFrame:
    """Unpivot a wide summary to one row per cell, for consumers that need a fixed schema."""
    pivot_names = summary.columns[2:]
    renamed = summary.toDF(
        "payment_method",
        "total_payment",
        *(f"cell_{i}" for i in range(len(pivot_names))),
    )
    cells = (
        F.struct(F.lit(name), F.lit(i + 1), F.col(f"cell_{i}"))
        for i, name in enumerate(pivot_names)
    )
    cell_type = "struct<column_name: string, column_position: int, amount: bigint>"
    cell_array = F.array(*(cell.cast(cell_type) for cell in cells)).cast(
        f"array<{cell_type}>"
    )
    return renamed.select("payment_method", "total_payment", F.inline_outer(cell_array))


def _column_name(method: str) -> str:
    return f"{method}_payment_method"


def _pivot_column_sql(method: str) -> str:
    return f"if(payment_method = {quote_literal(method)}, total_payment, NULL)"


def _summary_sql(methods: Sequence[str]) -> str:
    pivot_sql = "".join(
        f", {_pivot_column_sql(method)} AS {quote_identifier(_column_name(method))}"
        for method in methods
    )
    totals_sql = "SELECT payment_method, sum(payment_amount) AS total_payment FROM source GROUP BY ALL"
    return f"SELECT payment_method, total_payment{pivot_sql} FROM ({totals_sql})"
