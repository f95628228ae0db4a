"""Check that groups split into chunks produce exactly the same results as native window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hooplake.operators.ranking import with_dense_rank, with_position
from hooplake.operators.sequences import Sequences
from hooplake.operators.versions import keep_latest_row, keep_latest_version
from hooplake.session import MAX_TASK_ROWS, scoped_settings
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    group_sizes = {"hot": 120, "warm": 31, "small": 4, "single": 1, None: 9}
    records = [
        (key, position, rng.choice([None, None, 1, 2, 3]))
        for key, size in group_sizes.items()
        for position in rng.sample(range(-500, 500), size)
    ]
    return spark.createDataFrame(
        rng.sample(records, len(records)), "key string, place int, value int"
    ).checkpoint()


def neighbours(window):
    return {
        "before": F.lag("value").over(window),
        "second_after": F.lead("value", 2).over(window),
        "recent": F.sum("value").over(window.rowsBetween(-7, -1)),
    }


# A limit of 2 produces chunks smaller than the window frames.
@pytest.mark.parametrize("limit", [2, 30, 1000])
def test_sequence_operations_match_native_window(spark, rows, limit):
    window = Window.partitionBy("key").orderBy("place")
    is_run_start = F.lag("place").over(window).isNull() | ~F.col("value").eqNullSafe(
        F.lag("value").over(window)
    )
    expected = rows.withColumns(
        neighbours(window)
        | {
            "total": F.sum("value").over(Window.partitionBy("key")),
            "so_far": F.sum(F.zeroifnull("value")).over(window),
            "last": F.last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "run": is_run_start.cast("int"),
        }
    ).withColumn("run", F.sum("run").over(window))

    with scoped_settings(spark, {MAX_TASK_ROWS: str(limit)}):
        sequences = Sequences.of(
            rows.union(rows.where("place > 0")), ["key"], ["place"]
        )
    actual = (
        sequences.distinct()
        .with_neighbours(neighbours, behind=7, ahead=2)
        .with_totals(total=F.sum("value"))
        .with_running_sums(so_far=F.zeroifnull("value"))
        .with_previous(last=F.col("value"))
        .with_run_numbers("run", "value")
    )
    assert (sequences.long is None) == (limit == 1000)
    assert actual.rows().dtypes == expected.dtypes
    assert_same_rows(actual.rows().collect(), expected.collect())


def test_skewed_key_is_split_across_tasks(spark):
    skewed_df = spark.range(4000).select(F.lit("hot").alias("key"), "id")
    with scoped_settings(
        spark,
        {
            MAX_TASK_ROWS: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_df = (
            Sequences.of(skewed_df, ["key"], ["id"])
            .with_running_sums(place=F.lit(1))
            .rows()
        )
        task_assignments = numbered_df.select(
            "id", "place", F.spark_partition_id().alias("task")
        ).toPandas()
    assert (task_assignments["place"] == task_assignments["id"] + 1).all()
    assert task_assignments["task"].value_counts().max() < 2000


def test_dense_rank_matches_native_window(rows):
    non_null_df = rows.dropna()
    expected = non_null_df.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_same_rows(
        with_dense_rank(non_null_df, ["key"], "value", "rank").collect(),
        expected.collect(),
    )


def test_positions_are_consecutive_across_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(spark.range(1000).repartition(5), [F.desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (999 - i, i + 1) for i in range(1000)
    ]


def test_latest_versions(spark):
    versions_df = spark.createDataFrame(
        [
            ("a", 1, "old"),
            ("a", 2, "new"),
            ("a", None, "oldest"),
            ("b", 5, "only"),
            ("b", 5, "only"),
        ],
        "key string, version int, value string",
    )
    expected = [("a", 2, "new"), ("b", 5, "only")]
    assert_same_rows(
        keep_latest_row(versions_df, ["key"], "version").collect(), expected
    )
    assert_same_rows(
        keep_latest_version(versions_df, ["key"], "version").collect(),
        [*expected, expected[1]],
    )


def test_distinct_deduplicates_each_position_by_tiebreaker(spark, either_limits):
    versions_df = spark.range(60).selectExpr(
        "'a' AS key", "id % 20 AS place", "-id AS age"
    )
    deduplicated_df = (
        Sequences.of(versions_df, ["key"], ["place"]).distinct("age").rows()
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [("a", position, -40 - position) for position in range(20)],
    )
