"""Tests for catalog tables, incremental writes and the warehouse."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hooplake import Warehouse
from hooplake.session import materialize, scoped_settings, shared_folder
from hooplake.sources.incremental import (
    append_new_rows,
    high_water_mark,
    find_partitions_with_keys,
    upsert,
)
from hooplake.sources.tables import TableSpec, as_read
from tests.faults import stopping, stopping_halfway
from tests.rows import get_data_file_mtimes, values

SCORES = TableSpec(
    "silver",
    "scores",
    {"game_date": "string", "id": "string", "score": "int"},
    ("game_date",),
)
MON = "2025-01-06"
TUE = "2025-01-07"
WED = "2025-01-08"


def make_scores_df(spark, *rows):
    return spark.createDataFrame(list(rows), "game_date string, id string, score int")


def content(table):
    return values(table.read(), *SCORES.columns)


def to_local_path(location):
    return Path(location.removeprefix("file:"))


@pytest.fixture
def table(spark, warehouse):
    scores_table = warehouse.table(SCORES)
    scores_table.append(
        make_scores_df(spark, (MON, "01", 1), (TUE, "02", 2), (TUE, "03", 3))
    )
    return scores_table


def test_overwrite_preserves_other_partitions(spark, table):
    monday_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(table.location).items()
        if MON in path
    }
    table.overwrite_partitions(make_scores_df(spark, (TUE, "04", 4)))
    table.overwrite_partitions(make_scores_df(spark))
    assert content(table) == [(MON, "01", 1), (TUE, "04", 4)]
    assert monday_mtimes.items() <= get_data_file_mtimes(table.location).items()


def test_replaced_partitions_do_not_reappear_in_new_catalog(spark, warehouse, table):
    table.replace(make_scores_df(spark, (MON, "09", 9)))
    reopened_table = Warehouse(spark, warehouse.root, f"{warehouse.name}_again").table(
        SCORES
    )
    assert content(table) == content(reopened_table) == [(MON, "09", 9)]
    assert high_water_mark(reopened_table) == date.fromisoformat(MON)


def test_high_water_mark_is_none_for_empty_table(warehouse):
    assert high_water_mark(warehouse.table(SCORES)) is None


def test_high_water_mark_supports_non_partition_columns(table):
    assert (
        high_water_mark(table, column="score"),
        high_water_mark(table, [(MON,)], "id"),
    ) == (3, "01")


def test_replace_evaluates_input_once(spark, table):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda game_date: call_count.add(1) or game_date
    ).asNondeterministic()
    table.replace(
        make_scores_df(spark, (WED, "04", 4)).withColumn(
            "game_date", counting_udf("game_date")
        )
    )
    assert (content(table), call_count.value) == ([(WED, "04", 4)], 1)
    table.replace(make_scores_df(spark))
    assert content(table) == []


def test_append_new_rows_skips_existing_keys(spark, table):
    for _ in range(2):
        append_new_rows(
            table, make_scores_df(spark, (TUE, "02", 99), (WED, "04", 4)), ["id"]
        )
    assert values(table.read(), "id", "score") == [
        ("01", 1),
        ("02", 2),
        ("03", 3),
        ("04", 4),
    ]


def test_append_ignores_temporary_files_from_killed_job(spark, table):
    root = to_local_path(table.location)
    shutil.copytree(
        root / f"game_date={MON}",
        root / f"_temporary/0/task_202501060000_0001_m_000000/game_date={WED}",
    )
    table.append(make_scores_df(spark, (WED, "04", 4)))
    assert values(table.read(), "id") == [("01",), ("02",), ("03",), ("04",)]


def test_append_retry_does_not_duplicate_rows_in_unregistered_partition(
    spark, warehouse, table
):
    new_df = make_scores_df(spark, (WED, "04", 4), (WED, "05", 5))
    with stopping_halfway("scores", committed="id = '04'"):
        append_new_rows(table, new_df, ["id"])
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (game_date = '{WED}')")
    append_new_rows(warehouse.table(SCORES), new_df, ["id"])
    assert values(table.read([(WED,)]), "id") == [("04",), ("05",)]


def test_upsert_removes_moved_key_from_old_partition(spark, warehouse, table):
    updates_df = make_scores_df(spark, (WED, "01", 5), (TUE, "02", None))
    upsert(
        table, updates_df, ["id"], find_partitions_with_keys(table, updates_df, ["id"])
    )
    assert content(table) == [(TUE, "02", None), (TUE, "03", 3), (WED, "01", 5)]
    assert not get_data_file_mtimes(f"{warehouse.root}/journal")


def test_next_job_recovers_partitions_from_interrupted_rewrite_once(
    spark, warehouse, table
):
    with stopping("overwrite_partitions", "scores", losing_partitions=True):
        upsert(table, make_scores_df(spark, (TUE, "02", 20)), ["id"])
    assert content(table) == [(MON, "01", 1)]

    assert content(warehouse.table(SCORES)) == [
        (MON, "01", 1),
        (TUE, "02", 20),
        (TUE, "03", 3),
    ]
    table.overwrite_partitions(make_scores_df(spark, (TUE, "05", 5)))
    assert content(warehouse.table(SCORES)) == [(MON, "01", 1), (TUE, "05", 5)]


def test_rewrite_leaves_table_unchanged_when_validation_fails(spark, warehouse, table):
    def fail_validation(_):
        raise ValueError("wrong count")

    rows_before = content(table)
    with pytest.raises(ValueError, match="wrong count"):
        table.rewrite(make_scores_df(spark), table.partitions(), verify=fail_validation)
    assert content(warehouse.table(SCORES)) == rows_before


def test_large_files_have_multiple_row_groups(spark, warehouse):
    long_id_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS id"
    scores_table = warehouse.table(SCORES)
    scores_table.append(
        spark.range(150_000, numPartitions=1).selectExpr(
            f"'{MON}' AS game_date", long_id_expr, "1 score"
        ),
        as_read,
    )
    (file,) = get_data_file_mtimes(scores_table.location)
    assert (
        pq.read_metadata(to_local_path(scores_table.location) / file).num_row_groups > 1
    )


def test_supports_special_characters_in_root_and_partition_values(spark, tmp_path):
    scores_table = Warehouse(spark, tmp_path / "it's a lake", "awkward").table(SCORES)
    scores_table.append(
        make_scores_df(spark, ("a/b=c%20 'd'", "01", 1), ("007", "02", 2))
    )
    assert scores_table.partitions() == {("a/b=c%20 'd'",), ("007",)}
    scores_table.replace(make_scores_df(spark, ("007", "03", 3)))
    assert content(scores_table) == [("007", "03", 3)]


def test_rejects_duplicate_or_invalid_warehouse_name(spark, warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, tmp_path, warehouse.name).table(SCORES)
    with pytest.raises(ValueError, match="lower-case"):
        Warehouse(spark, tmp_path, "a; b")


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scoped_settings_are_restored_on_exit(spark):
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "spark.sql.caseSensitive": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.sql.caseSensitive", None) is None
