"""Exact k-nearest-neighbour search in the unit cube, using only equi-joins.

A Z-order curve preserves locality, so a small window along it gives each point a search radius guaranteed to
contain its k nearest neighbours. A grid with cells sized to that radius then finds all points within it. Cells are
counted first, and dense ones are subdivided until those in range are small, so an outlier is never compared with
an entire cluster. Points with identical coordinates are deduplicated into one site and searched once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hooplake.operators.sequences import Sequences
from hooplake.operators.versions import top_n_per_key
from hooplake.session import materialize

# A Z-order curve is discontinuous at cell boundaries. A second, shifted curve tightens the radii near them.
_CURVE_SHIFTS = (0.0, 1 / 3)
_CURVE_BITS = 60

# Allows for floating-point error when a distance is recomputed.
_DISTANCE_TOLERANCE = 1e-12

# Cells with more sites than this are subdivided by `_GRID_REFINEMENT_FACTOR` per axis, while indices fit in a bigint.
_MAX_SITES_PER_CELL = 32
_GRID_REFINEMENT_FACTOR = 4
_MAX_GRID_SCALE = 2.0**58


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return up to `k` nearest neighbours of each point, as `position`, `neighbour_id` and `distance`.

    `id_col` must be unique. `axes` names at most five coordinate columns, each in [0, 1]. Ties go to the lower id.
    """
    axes = list(axes)
    # At most k + 1 points are needed per site: k neighbours plus the query point itself.
    site_points = top_n_per_key(points, axes, [id_col], k + 1)
    sites = materialize(
        site_points.groupBy(axes).agg(F.collect_list(id_col).alias("residents"))
    )

    within_radius = candidate_pairs(sites, axes, k).filter(
        F.col("distance") <= F.col("radius")
    )
    candidates = within_radius.select(
        *axes, "distance", F.explode("residents").alias("neighbour_id")
    )
    top_by_site = top_n_per_key(
        candidates, axes, ["distance", "neighbour_id"], k + 1
    ).groupBy(axes)
    nearest = top_by_site.agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
            "nearest"
        )
    )

    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.neighbour_id != F.col(id_col)),
        1,
        k,
    )
    # Materialize first: skew join optimization only applies when both join sides come directly from a shuffle.
    exploded = points.join(materialize(nearest), axes).select(
        id_col, F.posexplode(neighbours).alias("at", "each")
    )
    return exploded.select(
        id_col,
        (F.col("at") + 1).alias("position"),
        "each.neighbour_id",
        "each.distance",
    )


def candidate_pairs(sites: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Pair each site with candidate sites, returning their `distance` and point ids (`residents`).

    The candidates include every site within a `radius` that contains the k nearest neighbours.
    """
    cell_key = ["scale", *(f"cell_{axis}" for axis in axes)]
    probes = _initial_probes(
        materialize(_search_radii(sites.select(axes), axes, k)), axes
    )
    # Collects about 40 scales at most: they are powers of two, and no radius is below `_DISTANCE_TOLERANCE`.
    scales = F.lit(
        [row.scale for row in probes.select("scale").distinct().collect()]
    ).cast("array<double>")
    grid = _assign_grid_cells(
        sites.select(
            F.struct(axes).alias("site"), "residents", F.explode(scales).alias("scale")
        ),
        axes,
    )

    should_split = (F.col("sites") > max(_MAX_SITES_PER_CELL, k)) & (
        F.col("scale") < _MAX_GRID_SCALE
    )
    pair_dfs = []
    while True:
        probes = materialize(_prune_probes(probes, grid, axes, cell_key, k))
        pair_dfs.append(
            probes.filter(~should_split)
            .join(grid, cell_key)
            .select(*axes, "radius", "site", "residents")
        )
        if probes.filter(should_split).isEmpty():
            return reduce(DataFrame.union, pair_dfs).withColumn(
                "distance", _distance(axes, F.col("site"))
            )
        dense_grid = grid.join(
            probes.filter(should_split).select(cell_key).distinct(),
            cell_key,
            "left_semi",
        )
        refined = dense_grid.withColumns(
            {
                "parent": F.struct(cell_key),
                "scale": F.col("scale") * _GRID_REFINEMENT_FACTOR,
            }
        )
        grid = materialize(_assign_grid_cells(refined, axes))
        parent_probes = probes.filter(should_split).select(
            *axes, "radius", F.struct(cell_key).alias("parent")
        )
        probes = parent_probes.join(
            grid.select("parent", *cell_key).distinct(), "parent"
        )


def _distance(axes: list[str], other: Column) -> Column:
    return F.sqrt(sum((F.col(axis) - other[axis]) ** 2 for axis in axes))


def _search_radii(sites: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Compute a `radius` per site that contains k other sites, or the whole cube if there are fewer than k."""
    bits_per_axis = _CURVE_BITS // len(axes)

    def spread_bits(axis: str) -> Column:
        cell_index = F.floor((F.col(axis) + F.col("shift")) * 2 ** (bits_per_axis - 1))
        return F.conv(F.bin(cell_index), 2 ** len(axes), 10).cast("bigint")

    def compute_radius(window: WindowSpec) -> dict[str, Column]:
        nearby_sites = F.collect_list(F.struct(axes)).over(window.rowsBetween(-k, k))
        distances = F.sort_array(
            F.transform(nearby_sites, lambda other: _distance(axes, other))
        )
        return {"radius": F.coalesce(F.get(distances, k), F.lit(len(axes) ** 0.5))}

    z_value = sum(spread_bits(axis) * 2**i for i, axis in enumerate(axes))
    encoded = sites.withColumn(
        "shift", F.explode(F.lit(list(_CURVE_SHIFTS)))
    ).withColumn("along", z_value)
    curves = Sequences.of(encoded, ["shift"], ["along", *axes]).with_neighbours(
        compute_radius, behind=k, ahead=k
    )
    return (
        curves.rows()
        .groupBy(axes)
        .agg((F.min("radius") + _DISTANCE_TOLERANCE).alias("radius"))
    )


def _initial_probes(queries: DataFrame, axes: list[str]) -> DataFrame:
    """Explode each query into the grid cells in range, at most two per axis.

    Uses the finest grid whose cells are at least as wide as the search diameter.
    """
    radius, scale = F.col("radius"), F.col("scale")
    probes = queries.withColumn("scale", F.pow(2, F.floor(F.log2(0.5 / radius))))
    for axis in axes:
        cell_indices = F.sequence(
            F.floor((F.col(axis) - radius) * scale),
            F.floor((F.col(axis) + radius) * scale),
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(cell_indices))
    return probes


def _assign_grid_cells(grid: DataFrame, axes: list[str]) -> DataFrame:
    return grid.withColumns(
        {f"cell_{axis}": F.floor(F.col("site")[axis] * F.col("scale")) for axis in axes}
    )


def _prune_probes(
    probes: DataFrame, grid: DataFrame, axes: list[str], cell_key: list[str], k: int
) -> DataFrame:
    """Tighten each radius using cells with more than k sites, then drop probes of bounding boxes outside it."""
    bounding_boxes = grid.groupBy(cell_key).agg(
        F.count("*").alias("sites"),
        F.struct(*(F.min(F.col("site")[axis]).alias(axis) for axis in axes)).alias(
            "low"
        ),
        F.struct(*(F.max(F.col("site")[axis]).alias(axis) for axis in axes)).alias(
            "high"
        ),
    )
    gaps = [
        (F.col("low")[axis] - F.col(axis), F.col(axis) - F.col("high")[axis])
        for axis in axes
    ]
    min_distance = F.sqrt(sum(F.greatest(*gap, F.lit(0.0)) ** 2 for gap in gaps))
    max_distance = F.sqrt(sum(F.least(*gap) ** 2 for gap in gaps)) + _DISTANCE_TOLERANCE
    radius_bound = F.min(F.when(F.col("sites") > k, max_distance)).over(
        Window.partitionBy(axes)
    )
    tightened = probes.join(bounding_boxes, cell_key).withColumn(
        "radius", F.least("radius", radius_bound)
    )
    return tightened.filter(min_distance <= F.col("radius")).select(
        *axes, "radius", *cell_key, "sites"
    )
