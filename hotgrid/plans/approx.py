"""Sketch-based jobs that size skew and join output without exact enumeration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import pickup_point_text
from hotgrid.operators.joins import distance_join, valid_distance
from hotgrid.operators.sketches import approx_distinct_locations, approx_quantiles, heavy_hitters
from hotgrid.operators.trips import pickup_points
from hotgrid.operators.zones import zone_matches
from hotgrid.plans.hotcells import grid_counts
from hotgrid.plans.spatial import typed_points
from hotgrid.sources.tables import read_landmarks, read_taxi_zones, read_trip_lines


def approx_distinct_pickup_points_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone text with pickups: estimated distinct pickup locations (within a few percent)."""
    points = pickup_points(read_trip_lines(spark, data_dir)).select("x", "y")
    matches = zone_matches(points, read_taxi_zones(spark, data_dir).select("zone_row", "rectangle"))
    return approx_distinct_locations(matches, ["rectangle"])


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str,
                                quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 1.0)) -> DataFrame:
    """Approximate quantiles of pickups per occupied cell; 1.0 is the exact maximum."""
    counts = grid_counts(read_trip_lines(spark, data_dir))
    return approx_quantiles(counts, "points_in_cell", list(quantiles))


def distance_join_size(points: DataFrame, distance: float) -> DataFrame:
    """Estimated number of ordered point pairs within `distance`, self pairs included, as one row `pairs`.

    Points are counted per grid square of side distance/16, and each square
    stands at the mean of its points. A square meets some 800 others at most,
    so the work grows with the occupied squares and not with the pairs. Lone
    points are counted exactly; in dense regions the errors at the rim cancel.
    """
    side = F.lit(float(distance) / 16.0 if valid_distance(distance) else 1.0)
    locations = (
        points.groupBy(F.floor(F.col("x") / side), F.floor(F.col("y") / side))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("copies"))
    )
    left = locations.select(F.col("x").alias("left_x"), F.col("y").alias("left_y"), F.col("copies").alias("left_copies"))
    right = locations.select(F.col("x").alias("right_x"), F.col("y").alias("right_y"), F.col("copies").alias("right_copies"))
    pairs = distance_join(left, right, distance)
    total = pairs.agg(F.sum(F.col("left_copies") * F.col("right_copies")).alias("pairs"))
    if not valid_distance(distance):
        return total.select(F.lit(0.0).alias("pairs"))
    return total.select(F.coalesce(F.col("pairs"), F.lit(0)).cast("double").alias("pairs"))


def approx_distance_join_count(spark: SparkSession, data_dir: str, distance: float = 0.05) -> DataFrame:
    """Size of the landmark distance self-join, estimated without listing its pairs."""
    return distance_join_size(typed_points(read_landmarks(spark, data_dir)).select("x", "y"), distance)


def approx_heavy_pickup_points(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pickup point texts (field 5 as written) holding more than 1% of all trip lines."""
    texts = read_trip_lines(spark, data_dir).select(pickup_point_text(F.col("line")).alias("point_text"))
    return heavy_hitters(texts, "point_text", min_share)
