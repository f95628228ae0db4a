"""Check the iterative solvers, interval join and nearest-neighbour search against dense, brute-force references."""

import numpy as np
import pytest

from hooplake.operators.intervals import join_top_covering_intervals
from hooplake.operators.neighbours import candidate_pairs, nearest_neighbours
from hooplake.operators.propagation import propagate
from hooplake.operators.ridge import fit_effects
from hooplake.session import SHUFFLE_TASK_ROWS, scoped_settings
from tests.compare import assert_same_rows
from tests.usage import usage


def test_propagation_solves_each_system(spark, either_limits):
    rng = np.random.default_rng(1)
    constants = []
    edges = []
    expected = []
    for system, size in (("a", 12), ("b", 5), ("alone", 1)):
        weights = (
            rng.random((size, size))
            * (rng.random((size, size)) < 0.4)
            * (size > 1)
            / size
        )
        rhs = rng.integers(-2, 3, size).astype(float)
        constants += [(system, node, value) for node, value in enumerate(rhs.tolist())]
        edges += [
            (system, *map(int, index), float(weights[index]))
            for index in zip(*weights.nonzero())
        ]
        solution = np.linalg.solve(np.eye(size) - weights, rhs)
        expected += [
            (system, node, value) for node, value in enumerate(solution.tolist())
        ]

    actual = propagate(
        spark.createDataFrame(constants, "system string, node bigint, constant double"),
        spark.createDataFrame(
            edges, "system string, node bigint, source bigint, weight double"
        ),
    )
    assert_same_rows(actual.collect(), expected, tolerance=1e-6)


def test_multi_task_propagation_does_not_broadcast(spark):
    ring = spark.range(30).selectExpr(
        "'ring' AS system", "id AS node", "(id + 1) % 30 AS source", "0.1D AS weight"
    )
    with scoped_settings(spark, {SHUFFLE_TASK_ROWS: "20"}), usage(spark) as metrics:
        actual = propagate(
            ring.selectExpr("system", "node", "node AS constant"), ring
        ).collect()
    solution = np.linalg.solve(
        np.eye(30) - 0.1 * np.roll(np.eye(30), 1, axis=1), np.arange(30)
    )
    assert_same_rows(
        actual,
        [("ring", node, value) for node, value in enumerate(solution.tolist())],
        tolerance=1e-6,
    )
    assert metrics.plans and not any(
        "BroadcastExchange" in plan for plan in metrics.plans
    )


def test_effects_solve_the_normal_equations(spark, either_limits):
    rng = np.random.default_rng(2)
    num_members = 8
    ridge_penalty = 3.0
    matchups = [rng.permutation(num_members)[:5].tolist() for _ in range(30)]
    # One matchup has a dominant weight, which stalls plain fixed-point iteration.
    weights = np.array([1e6] + rng.integers(1, 9, 29).tolist())
    margins = weights * rng.normal(0, 5, 30)
    design = np.zeros((30, num_members))
    for row, member_ids in enumerate(matchups):
        design[row, member_ids] = [1, 1, -1, -1, -1]
    solution = np.linalg.solve(
        design.T * weights @ design + ridge_penalty * np.eye(num_members),
        design.T @ margins,
    )

    rows = [
        ("s", ids[:2], ids[2:], *measures)
        for ids, *measures in zip(matchups, weights.tolist(), margins.tolist())
    ]
    schema = "system string, side array<bigint>, against array<bigint>, weight double, margin double"
    effects = fit_effects(
        spark.createDataFrame([*rows, ("level", [1], [2], 4.0, 0.0)], schema),
        ridge_penalty,
    )
    expected = [
        ("s", member, effect) for member, effect in enumerate(solution.tolist())
    ]
    assert_same_rows(
        effects.collect(),
        [*expected, ("level", 1, 0.0), ("level", 2, 0.0)],
        tolerance=1e-3,
    )


def test_normal_matrix_is_materialized_with_one_row_per_member(spark, monkeypatch):
    checkpoints = []

    def materialize_spy(df):
        checkpoints.append(df.checkpoint())
        return checkpoints[-1]

    monkeypatch.setattr("hooplake.operators.ridge.materialize", materialize_spy)
    lineups = ("sequence(1, 5) AS side", "sequence(6, 10) AS against")
    effects = fit_effects(
        spark.range(1).selectExpr(
            "'s' AS system", *lineups, "1D AS weight", "11D AS margin"
        ),
        1.0,
    )
    assert_same_rows(
        effects.collect(),
        [("s", member, 1.0 if member <= 5 else -1.0) for member in range(1, 11)],
    )
    assert max(df.count() for df in checkpoints) == 10


def test_fit_iterations_do_not_broadcast_effects_or_shuffle_matrix(
    spark, either_limits
):
    lineups = ("sequence(1, 100) AS side", "sequence(101, 200) AS against")
    matchups = spark.range(1).selectExpr(
        "'s' AS system", *lineups, "1D AS weight", "201D AS margin"
    )
    with usage(spark) as metrics:
        effects = fit_effects(matchups, 1.0).collect()
    assert_same_rows(
        effects,
        [("s", member, 1.0 if member <= 100 else -1.0) for member in range(1, 201)],
    )
    assert not any("Broadcast" in plan for plan in metrics.plans)
    assert sum(stage.shuffleWriteRecords() for stage in metrics.stages) < 2.5 * 200**2


def test_interval_join_returns_bounded_candidates_including_top_ranked(spark):
    rng = np.random.default_rng(5)
    interval_rows = [
        ("k", rank, *sorted(bounds))
        for rank, bounds in enumerate(rng.integers(0, 300, (2000, 2)).tolist())
    ]
    intervals = spark.createDataFrame(
        interval_rows, "key string, rank int, first bigint, end bigint"
    )
    positions = spark.range(300).selectExpr(
        "'k' AS key", "id AS position", "300 AS length"
    )
    actual = (
        join_top_covering_intervals(positions, intervals, ["key"], [], ["rank"], 3)
        .toPandas()
        .groupby("position")["rank"]
    )
    expected = {
        pos: [rank for _, rank, start, end in interval_rows if start <= pos < end][:3]
        for pos in range(299)
    }
    assert {
        pos: sorted(ranks)[:3] for pos, ranks in actual
    } == expected and actual.size().max() <= 3 * 9


def assert_exact_neighbours(spark, points, k=5):
    points_df = spark.createDataFrame(
        [(i, *xy) for i, xy in enumerate(points.tolist())], "id int, x double, y double"
    )
    actual = (
        nearest_neighbours(points_df, "id", ["x", "y"], k)
        .orderBy("id", "position")
        .toPandas()
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    num_neighbours = min(k, len(points) - 1)
    assert actual["position"].tolist() == list(range(1, num_neighbours + 1)) * len(
        points
    )
    assert (
        not actual.duplicated(["id", "neighbour_id"]).any()
        and (actual["id"] != actual["neighbour_id"]).all()
    )
    np.testing.assert_allclose(
        actual["distance"], distances[actual["id"], actual["neighbour_id"]], atol=1e-12
    )
    np.testing.assert_allclose(
        actual["distance"],
        np.sort(distances)[:, 1 : num_neighbours + 1].ravel(),
        atol=1e-12,
    )


def test_neighbours_are_exact_for_clusters_duplicates_and_outliers(
    spark, either_limits
):
    rng = np.random.default_rng(3)
    cluster = 0.5 + rng.normal(0, 1e-4, (120, 2))
    duplicates = np.full((150, 2), 0.25)
    assert_exact_neighbours(
        spark,
        np.vstack(
            [cluster, duplicates, rng.random((150, 2)), [[0, 0], [1, 1], [0, 1]]]
        ),
    )


def test_outliers_are_not_compared_with_a_whole_cluster(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([0.5 + rng.normal(0, 0.002, (4000, 2)), rng.random((12, 2))])
    points_df = spark.createDataFrame(
        [([i], *xy) for i, xy in enumerate(points.tolist())], ["residents", "x", "y"]
    )
    candidate_counts = (
        candidate_pairs(points_df, ["x", "y"], k=5)
        .groupBy("x", "y")
        .count()
        .toPandas()["count"]
    )
    assert (
        len(candidate_counts) == len(points)
        and candidate_counts.max() < 300
        and candidate_counts.mean() < 60
    )


@pytest.mark.parametrize(
    "points", [[[0.5, 0.5]], [[0, 0], [1, 1], [1, 1]]], ids=["alone", "three"]
)
def test_fewer_points_than_neighbours(spark, points):
    assert_exact_neighbours(spark, np.array(points, dtype=float))
