"""Tests for the dynamically pivoted payment summary. All payments are synthetic."""

import pytest

from hooplake.plans.payments import publish_summary, unpivot_summary, pivot_summary
from hooplake.plans.steps import dynamic_pivot
from hooplake.session import scoped_settings
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import RAW_PAYMENTS
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_feed_df


def payments(spark, *transactions):
    rows = [
        {"payment_method": method, "payment_amount": amount}
        for method, amount in transactions
    ]
    return make_feed_df(spark, "payment_transactions", rows)


def test_pivot_puts_each_total_in_its_payment_method_column(spark):
    max_int32 = 2**31 - 1
    summary_df = pivot_summary(
        payments(
            spark,
            ("cash", max_int32),
            ("cash", max_int32),
            ("card", -4),
            (None, 3),
            ("gift", None),
        )
    )
    assert summary_df.columns[2:] == [
        "card_payment_method",
        "cash_payment_method",
        "gift_payment_method",
    ]
    expected = [
        ("card", -4, -4, None, None),
        ("cash", 2 * max_int32, None, 2 * max_int32, None),
        ("gift", None, None, None, None),
        (None, 3, None, None, None),
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_unpivot_keeps_total_row_when_all_methods_are_null(spark):
    assert unpivot_summary(pivot_summary(payments(spark, (None, 3)))).collect() == [
        (None, 3, None, None, None)
    ]


def test_pivot_raises_when_methods_exceed_pivot_max_values(spark):
    with scoped_settings(spark, {"spark.sql.pivotMaxValues": "1"}), pytest.raises(
        ValueError, match="More than 1"
    ):
        pivot_summary(payments(spark, ("card", 1), ("cash", 1)))


def test_persistent_view_and_dataframe_preserve_all_method_names(
    spark, warehouse, rough_feeds
):
    warehouse.table(RAW_PAYMENTS).replace(Feeds(spark, rough_feeds).payments)
    publish_summary(warehouse)
    for summary_df in (
        spark.table(f"{warehouse.name}_gold.payment_summary"),
        dynamic_pivot(spark, rough_feeds),
    ):
        assert_matches_sql(
            unpivot_summary(summary_df), load_statement("payment_summary"), rough_feeds
        )
