"""Fixed-point solver for sparse linear systems of the form: value = constant + weighted sum of other values.

Each iteration is a join and an aggregation over the edges, so neither nodes nor edges have to fit on one machine.
Values are never broadcast, as that would collect them all on the driver in every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.session import materialize, scoped_settings, shuffle_tasks

_ITERATIONS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 1000
_NODE_KEY = ["system", "node"]
_SOURCE_KEY = ["system", "source"]


def propagate(
    constants: DataFrame, edges: DataFrame, tolerance: float = 1e-6, start: float = 0.0
) -> DataFrame:
    """Solve for the `value` of every (system, node) in `constants`, given each node's `constant`.

    `edges` has columns (system, node, source, weight): each edge adds `weight` times the source's value to the node.
    Every cycle must be damped for the iteration to converge. Values are initialized to `start`, and iteration stops
    when no value's relative change between checkpoints exceeds `tolerance`.
    """
    spark = constants.sparkSession
    constants = materialize(
        constants.selectExpr(*_NODE_KEY, "double(constant) AS value")
    )
    edges = materialize(edges.select(*_NODE_KEY, "source", "weight"))
    num_partitions = shuffle_tasks(spark, constants.count() + edges.count())
    # Disable AQE so that checkpoints preserve their partitioning, which saves two shuffles per iteration.
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    ):
        return _iterate_to_convergence(
            constants, materialize(edges.repartition(*_SOURCE_KEY)), tolerance, start
        )


def _iterate_to_convergence(
    constants: DataFrame, edges: DataFrame, tolerance: float, start: float
) -> DataFrame:
    """Iterate over `edges` partitioned by source, so each node's sum is co-partitioned with its outgoing edges."""
    constants = materialize(constants.repartition(*_NODE_KEY))
    values = constants.withColumn("value", F.lit(float(start)))
    exceeds_tolerance = F.abs(F.col("value") - F.col("earlier")) > tolerance * F.abs(
        "value"
    )

    for _ in range(_MAX_CHECKPOINTS):
        previous_values = values.withColumnRenamed("value", "earlier").hint(
            "shuffle_hash"
        )
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            source_values = values.withColumnRenamed("node", "source").hint(
                "shuffle_hash"
            )
            contributions = edges.join(source_values, _SOURCE_KEY).selectExpr(
                *_NODE_KEY, "weight * value"
            )
            values = (
                constants.union(contributions)
                .groupBy(_NODE_KEY)
                .agg(F.sum("value").alias("value"))
            )
        values = materialize(values)
        if values.join(previous_values, _NODE_KEY).filter(exceeds_tolerance).isEmpty():
            return values
    raise ArithmeticError(
        f"Values still move after {_MAX_CHECKPOINTS * _ITERATIONS_PER_CHECKPOINT} sweeps"
    )
