"""Nearest-neighbour join: the k nearest candidates of every point, however far away.

Without a distance limit a grid join does not know where to stop. Here a square
that holds all points is halved again and again. For each location, the smallest
of its squares with enough candidates bounds how far the nearest ones can be: no
farther than the farthest corner of the box around those candidates. Only squares of
that size within this distance are searched, and what lies beyond it is dropped
before anything is sorted. Dense regions thus use small squares and empty ones large
squares.

Points at one location share one search, and of candidates at one location only
the few with the smallest ids can be among anybody's nearest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def candidates_in_reach(points: DataFrame, candidates: DataFrame, wanted: int) -> DataFrame:
    """`x, y, neighbor_id, distance`: for each location of `points`, its `wanted` nearest candidates and few others."""
    place = Window.partitionBy("x", "y").orderBy("point_id")
    stops = candidates.select("point_id", "x", "y").withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= wanted)
    stops = stops.select(F.col("point_id").alias("neighbor_id"), F.col("x").alias("stop_x"), F.col("y").alias("stop_y"))

    extent = points.select("x", "y").unionAll(candidates.select("x", "y"))
    low_x, low_y, high_x, high_y = extent.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if low_x is None:
        low_x = low_y = high_x = high_y = 0.0
    span = max(high_x - low_x, high_y - low_y) or 1.0
    depth = math.ceil(math.log(stops.count() + 1, 4)) + 8  # clusters are far denser than the average

    def square(value: Column, low: float, level: Column) -> Column:
        count = F.pow(F.lit(2.0), level)
        return F.least(F.greatest(F.floor((value - low) / span * count), F.lit(0)), count.cast("long") - 1)

    levels = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    tree = stops.select("*", levels).select(
        "*", square(F.col("stop_x"), low_x, F.col("level")).alias("sx"), square(F.col("stop_y"), low_y, F.col("level")).alias("sy")
    )
    bounds = [f("stop_" + axis).alias(f"{name}_{axis}") for axis in "xy" for name, f in (("min", F.min), ("max", F.max))]
    full = tree.groupBy("level", "sx", "sy").agg(F.count(F.lit(1)).alias("n"), *bounds).where(F.col("n") >= wanted).drop("n")

    locations = points.select("x", "y").distinct()
    own = locations.select("*", levels).select(
        "*", square(F.col("x"), low_x, F.col("level")).alias("sx"), square(F.col("y"), low_y, F.col("level")).alias("sy")
    )
    to_far_side = (F.greatest(F.col(v) - F.col(f"min_{v}"), F.col(f"max_{v}") - F.col(v)) for v in "xy")
    smallest = own.join(full, ["level", "sx", "sy"]).select("x", "y", "level", F.hypot(*to_far_side).alias("far"))
    smallest = smallest.groupBy("x", "y").agg(F.max(F.struct("level", "far")).alias("found"))
    searched = locations.join(smallest, ["x", "y"], "left").select(
        "x", "y", F.coalesce("found.level", F.lit(0)).alias("level"), F.col("found.far").alias("far")
    )
    diagonal = F.lit(span * math.sqrt(2)) / F.pow(F.lit(2.0), "level")
    searched = searched.withColumn("reach", F.least("far", diagonal) * (1 + 1e-6)).drop("far")

    def reached(value: str, low: float) -> Column:
        return F.explode(F.sequence(*(square(F.col(value) + r, low, F.col("level")) for r in (-F.col("reach"), F.col("reach")))))

    searched = searched.withColumn("sx", reached("x", low_x)).withColumn("sy", reached("y", low_y))
    dx, dy = F.col("x") - F.col("stop_x"), F.col("y") - F.col("stop_y")
    met = searched.join(tree, ["level", "sx", "sy"]).where(F.hypot(dx, dy) <= F.col("reach"))
    return met.select("x", "y", "neighbor_id", F.sqrt(dx * dx + dy * dy).alias("distance"))


def nearest_neighbors(points: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """`point_id, rank, neighbor_id, distance`: the `k` nearest `candidates` of each of `points` but itself.

    Both sides carry `point_id, x, y` with finite coordinates. Ties go to the
    smallest neighbor_id.
    """
    wanted = k + 1  # a point may be a candidate itself
    met = candidates_in_reach(points, candidates, wanted)
    nearest = Window.partitionBy("x", "y").orderBy("distance", "neighbor_id")
    met = met.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= wanted).drop("nth")

    ranked = Window.partitionBy("point_id").orderBy("distance", "neighbor_id")
    return (
        points.select("point_id", "x", "y")
        .join(met, ["x", "y"])
        .where(F.col("point_id") != F.col("neighbor_id"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("point_id", "rank", "neighbor_id", "distance")
    )
