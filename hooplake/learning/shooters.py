"""Player shot profiles, similarity search and archetype clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import is_credited, is_shot
from hooplake.operators.neighbours import nearest_neighbours
from hooplake.schemas import FEED_EVENT_KEY
from hooplake.session import materialize
from hooplake.sources.warehouse import GOLD, Warehouse

MIN_SHOTS = 20
NUM_NEIGHBOURS = 5
NUM_ARCHETYPES = 4

# One column per distance bucket, and the lower bounds in feet of the last three buckets.
SHOT_SHARE_COLUMNS = ("rim_share", "short_share", "mid_share", "long_share")
RANGE_STARTS = (5, 14, 23)


def build_shot_profiles(plays: DataFrame, min_shots: int = MIN_SHOTS) -> DataFrame:
    """Compute shot shares by distance bucket for players with at least `min_shots` shots in the raw feed."""
    distance = F.col("shotdistance")
    shots = plays.filter(
        is_shot(F.col("actiontype"))
        & is_credited(F.col("personid"))
        & distance.isNotNull()
    )
    shot_range = sum((distance >= start).cast("int") for start in RANGE_STARTS).alias(
        "range"
    )
    by_player = (
        shots.select(*FEED_EVENT_KEY, "personid", shot_range)
        .distinct()
        .groupBy("personid")
    )
    shares = (
        (F.count_if(F.col("range") == i) / F.count("*")).alias(name)
        for i, name in enumerate(SHOT_SHARE_COLUMNS)
    )
    return materialize(
        by_player.agg(F.count("*").alias("shots"), *shares).filter(
            F.col("shots") >= min_shots
        )
    )


def find_similar_players(
    profiles: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each player's exact nearest neighbours by Euclidean distance between shot profiles.

    The four shares sum to 1, so they span three dimensions. Adding the first share to each of the others maps
    them to three coordinates while preserving all distances.
    """
    rim_col, *other_cols = SHOT_SHARE_COLUMNS
    points = profiles.select(
        "personid", *((F.col(rim_col) + F.col(name)).alias(name) for name in other_cols)
    )
    return nearest_neighbours(points, "personid", other_cols, num_neighbours)


def with_archetypes(
    profiles: DataFrame, num_archetypes: int = NUM_ARCHETYPES, seed: int = 1
) -> DataFrame:
    """Add an `archetype` column with each profile's k-means cluster id."""
    if profiles.isEmpty():
        return profiles.withColumn("archetype", F.lit(0))
    vectors = profiles.withColumn(
        "features", array_to_vector(F.array(*SHOT_SHARE_COLUMNS))
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_archetypes,
        seed=seed,
        maxIter=100,
        solver="row",
        predictionCol="archetype",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def find_archetypes(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    """Cluster players by shot profile and write each cluster's size and mean shares to `archetype_profiles`."""
    clustered = with_archetypes(build_shot_profiles(plays))
    means = (F.avg(name).alias(name) for name in SHOT_SHARE_COLUMNS)
    warehouse.save(
        GOLD,
        "archetype_profiles",
        clustered.groupBy("archetype").agg(F.count("*").alias("players"), *means),
    )
    return clustered
