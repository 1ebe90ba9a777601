"""Classify points as DBSCAN core, border or noise (Ester et al., 1996) from the neighbour table.

A typical claim is within the radius of a fixed fraction of all claims, so there are too many pairs
to enumerate. A point's few nearest neighbours are enough to determine whether it is a core point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DBSCAN eps and minPts: a core point has at least MIN_POINTS claims, itself included, within RADIUS.
RADIUS = 1.8
MIN_POINTS = 4


def is_non_core(radius: float = RADIUS, min_points: int = MIN_POINTS) -> Column:
    """Return a predicate for non-core rows of the neighbour table, the only rows DBSCAN needs."""
    core_distance = F.try_element_at("neighbours", F.lit(min_points - 1))["distance"]
    return core_distance.isNull() | (core_distance > radius)


def get_non_core_points(
    neighbours: DataFrame, radius: float = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return the non-core points with their ``nearest_core`` id, which is null for noise.

    A non-core point has so few points within ``radius`` that its neighbour list contains them all.
    """
    non_core = neighbours.filter(is_non_core(radius, min_points))
    nearest_cores = (
        non_core.select("id", F.posexplode("neighbours").alias("place", "neighbour"))
        .selectExpr("id", "place", "neighbour.distance", "neighbour.id AS other")
        .filter(F.col("distance") <= radius)
        .join(non_core.select(F.col("id").alias("other")), "other", "left_anti")
        .groupBy("id")
        .agg(F.min_by("other", "place").alias("nearest_core"))
    )
    return non_core.select("id").join(nearest_cores, "id", "left")


def classify_points(non_core: DataFrame) -> DataFrame:
    """Return ``(id, point_kind)`` for ``get_non_core_points`` rows; other points are ``core``."""
    kind = F.when(F.isnull("nearest_core"), "noise").otherwise("border")
    return non_core.select("id", kind.alias("point_kind"))
