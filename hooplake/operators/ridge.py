"""Ridge regression of margins on participants: margin = effects of one side - effects of the other.

There is one coefficient per team or player, so the coefficients grow with the data and can't be held on the driver
as in MLlib. The normal equations are solved by the preconditioned conjugate gradient method instead. The sparse
matrix is built and partitioned once. Each iteration then shuffles only partial sums and collects five scalars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.session import materialize, scoped_settings, shuffle_tasks

_MAX_ITERATIONS = 500
_MAX_ENTRIES_PER_LIST = 2**19
_MEMBER_KEY = ["system", "member"]
_STATE_COLUMNS = ["diagonal", "residual", "effect", "direction"]


def fit_effects(
    matchups: DataFrame, l2_penalty: float, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate the `effect` of every (system, member) in `matchups`.

    A matchup has a `system`, the id arrays `side` and `against`, a `weight` (games or possessions) and the side's
    total `margin` over that weight. `l2_penalty` shrinks effects towards 0, like adding that weight of zero-margin
    play for every member. Iteration stops when no residual exceeds `tolerance` times `l2_penalty`.
    """
    spark = matchups.sparkSession
    matrix = materialize(_to_adjacency_lists(_normal_matrix(matchups)))
    member_totals = (
        explode_signed_members(matchups)
        .groupBy(_MEMBER_KEY)
        .agg(
            (F.sum("weight") + float(l2_penalty)).alias("diagonal"),
            F.sum(F.col("sign") * F.col("margin").cast("double")).alias("residual"),
        )
    )
    num_lists, num_entries = matrix.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("entries")))
    ).first()
    # Each task may emit a partial sum for every member, so use more tasks than cores only for very many members.
    num_tasks = max(
        shuffle_tasks(spark, num_lists),
        min(shuffle_tasks(spark, num_entries), spark.sparkContext.defaultParallelism),
    )
    # Disable AQE so that checkpoints preserve their partitioning.
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_tasks),
        },
    ):
        return _solve_conjugate_gradient(
            member_totals,
            materialize(matrix.repartition(*_MEMBER_KEY)),
            l2_penalty,
            tolerance,
        )


def explode_signed_members(matchups: DataFrame) -> DataFrame:
    """Return one row per matchup and `member`, with `sign` 1 for members of `side` and -1 for `against`."""
    members = matchups.select(
        "*", F.posexplode(F.concat("side", "against")).alias("at", "member")
    )
    sign = F.when(F.col("at") < F.size("side"), 1).otherwise(-1)
    return members.withColumn("sign", sign).drop("at", "side", "against")


def _solve_conjugate_gradient(
    member_totals: DataFrame, matrix: DataFrame, l2_penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations. `matrix` is partitioned by member, and the state is co-partitioned with it."""
    diagonal, residual, effect, direction, product = map(
        F.col, (*_STATE_COLUMNS, "product")
    )
    state = materialize(
        member_totals.withColumns(
            {"effect": F.lit(0.0), "direction": residual / diagonal}
        )
    )
    # One pass yields both the step size and, by expanding the square, the squared norm of the next residual.
    agg_exprs = (
        F.max(F.abs(residual)),
        F.sum(residual * residual / diagonal),
        F.sum(direction * product),
        F.sum(residual * product / diagonal),
        F.sum(product * product / diagonal),
    )

    for _ in range(_MAX_ITERATIONS):
        state = materialize(_with_product(state, matrix, l2_penalty))
        max_residual, norm_sq, curvature, cross_term, product_norm_sq = state.agg(
            *agg_exprs
        ).first()
        if not max_residual or max_residual <= tolerance * l2_penalty:
            return state.select(*_MEMBER_KEY, "effect")
        step_size = norm_sq / curvature
        next_norm_sq = max(
            norm_sq
            - 2 * step_size * cross_term
            + step_size * step_size * product_norm_sq,
            0.0,
        )
        next_residual = residual - step_size * product
        next_direction = next_residual / diagonal + next_norm_sq / norm_sq * direction
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": next_residual,
                "direction": next_direction,
            }
        )
    raise ArithmeticError(f"Effects still move after {_MAX_ITERATIONS} steps")


def _normal_matrix(matchups: DataFrame) -> DataFrame:
    """Build the normal matrix: for each pair of members, their weight as teammates minus their weight as opponents.

    A matchup with n members produces n * n entries: 4 for teams and 100 for lineups. Partitions are sized by entry
    count, and range partitioning co-locates similar sides, so most entries are aggregated map-side.
    """
    num_members = F.size(F.concat("side", "against")).cast("bigint")
    num_tasks = shuffle_tasks(
        matchups.sparkSession,
        matchups.agg(F.zeroifnull(F.sum(num_members * num_members))).first()[0],
    )
    partitioned = matchups.repartitionByRange(num_tasks, "system", "side", "against")
    with_members = partitioned.withColumns(
        {"met": F.concat("side", "against"), "side_size": F.size("side")}
    )
    pairs = explode_signed_members(with_members).select(
        "*", F.posexplode("met").alias("at", "other")
    )
    pair_sign = F.when(F.col("at") < F.col("side_size"), F.col("sign")).otherwise(
        -F.col("sign")
    )
    return pairs.groupBy(*_MEMBER_KEY, "other").agg(
        F.sum(pair_sign * F.col("weight")).alias("entry")
    )


def _to_adjacency_lists(matrix: DataFrame) -> DataFrame:
    """Convert the matrix to bounded-length adjacency lists per member, as parallel arrays `others` and `entries`.

    Every iteration scans the whole matrix, and arrays are much cheaper to read than one row per entry.
    """
    chunk_id = F.expr(f"monotonically_increasing_id() div {_MAX_ENTRIES_PER_LIST}")
    chunks = (
        matrix.repartition(*_MEMBER_KEY)
        .withColumn("part", chunk_id)
        .groupBy(*_MEMBER_KEY, "part")
    )
    adjacency_lists = chunks.agg(
        F.collect_list(F.struct("other", "entry")).alias("met")
    )
    return adjacency_lists.selectExpr(
        *_MEMBER_KEY, "met.other AS others", "met.entry AS entries"
    )


def _with_product(state: DataFrame, matrix: DataFrame, l2_penalty: float) -> DataFrame:
    """Add `product`, the regularized normal matrix times the search direction, to the state.

    The matrix is symmetric, so a member's adjacency lists give its contribution to each neighbour's product.

    State and contributions are combined with a union. A second join would square Spark's size estimate for the state
    in every iteration, even with checkpoints, until computing the estimate took longer than the query itself.
    """
    joined = matrix.join(
        state.select(*_MEMBER_KEY, "direction").hint("shuffle_hash"), _MEMBER_KEY
    )
    exploded = joined.select(
        "system", "direction", "entries", F.posexplode("others").alias("at", "member")
    )
    contributions = exploded.selectExpr(
        *_MEMBER_KEY, "entries[at] * direction AS product"
    )
    terms = state.withColumn("product", l2_penalty * F.col("direction")).unionByName(
        contributions, allowMissingColumns=True
    )
    return terms.groupBy(_MEMBER_KEY).agg(
        *(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "product"))
    )
