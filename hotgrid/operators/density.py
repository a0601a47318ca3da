"""Density clusters of weighted locations: core, border and noise, exact at any density.

A location is core if enough points lie near it. Most locations are judged together with
their grid square: squares surely within reach give a lower bound of the points near, squares
possibly within reach an upper bound. Only squares whose bounds disagree look at locations.

Squares are so small that core locations in one square are always linked. Squares surely
within reach are linked next, and only core locations of squares still apart are compared.
"""

from __future__ import annotations

from math import hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.components import connected_components
from hotgrid.operators.joins import attach_one_row, distance_join, planar_distance, valid_distance
from hotgrid.sources.storage import ensure_checkpoint_dir

SQUARES_PER_DISTANCE = 4
SLACK = 1e-3  # squares this near the limit, as a share of the distance, are left to the exact test
FAR_SQUARE = 1 << 40  # beyond it, rounding may misplace a location by a noticeable part of a square


def _offsets(sure: bool | None = None) -> Column:
    """Steps `i, j` to squares that may be within reach, each with `sure`: whether all their locations are."""
    n, steps = SQUARES_PER_DISTANCE, range(-SQUARES_PER_DISTANCE - 1, SQUARES_PER_DISTANCE + 2)
    near = [
        (i, j, hypot(abs(i) + 1, abs(j) + 1) <= n * (1 - SLACK))
        for i in steps for j in steps if hypot(max(abs(i) - 1, 0), max(abs(j) - 1, 0)) <= n * (1 + SLACK)
    ]
    kept = [o for o in near if sure is None or o[2] == sure]
    return F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(s).alias("sure")) for i, j, s in kept])


def _moved(df: DataFrame, offsets: Column) -> DataFrame:
    """Each row once per offset, `sx, sy` moved by it."""
    moved = df.withColumn("_o", F.explode(offsets))
    return moved.withColumns({"sx": F.col("sx") + F.col("_o.i"), "sy": F.col("sy") + F.col("_o.j"), "sure": F.col("_o.sure")}).drop("_o")


def _core_locations(placed: DataFrame, distance: float, needed: DataFrame) -> DataFrame:
    """The rows of `placed` (x, y, pickups, sx, sy) with at least `needed` (one row) pickups within `distance`."""
    squares = placed.groupBy("sx", "sy").agg(F.sum("pickups").alias("held"))
    reached = _moved(squares.withColumns({"at_x": F.col("sx"), "at_y": F.col("sy")}), _offsets())
    bounds = reached.groupBy("sx", "sy").agg(
        F.sum(F.when(F.col("sure"), F.col("held")).otherwise(0)).alias("low"), F.sum("held").alias("high"),
        F.max((F.col("at_x") == F.col("sx")) & (F.col("at_y") == F.col("sy"))).alias("occupied"),
    )
    possible = attach_one_row(bounds.where("occupied"), needed).where("high >= needed").drop("occupied", "high")
    judged = placed.join(possible, ["sx", "sy"]).checkpoint()
    undecided = judged.where("low < needed")
    ends = undecided.select(F.col("x").alias("left_x"), F.col("y").alias("left_y"), F.col("pickups").alias("own"))
    others = placed.select(F.col("x").alias("right_x"), F.col("y").alias("right_y"), F.col("pickups").alias("near"))
    counted = distance_join(ends, others, distance, keep="totals").select(F.col("left_x").alias("x"), F.col("left_y").alias("y"), "near")
    core = undecided.join(counted, ["x", "y"]).where("near >= needed")
    return judged.where("low >= needed").select(*placed.columns).unionByName(core.select(*placed.columns))


def _linked(nodes: DataFrame, edges: DataFrame, label: str) -> DataFrame:
    """`nodes` with `label` replaced by the smallest label that `edges` (src, dst) connect it to."""
    found = connected_components(edges)
    joined = nodes.join(found, nodes[label] == found["node"], "left")
    return joined.withColumn(label, F.coalesce("component", label)).drop("node", "component")


def _clustered(core: DataFrame, distance: float) -> DataFrame:
    """Core locations `x, y` with `cluster_x, cluster_y`, the first location of their cluster."""
    squares = core.select("sx", "sy").distinct().withColumn("square", F.monotonically_increasing_id()).checkpoint()
    target = squares.withColumnRenamed("square", "dst")
    sure = _moved(squares.withColumnRenamed("square", "src"), _offsets(sure=True)).join(target, ["sx", "sy"]).where("src < dst")
    joined = _linked(squares, sure.select("src", "dst"), "square").checkpoint()
    # What is left to find: core locations within reach whose squares are not connected yet.
    ends = _moved(joined.withColumnRenamed("square", "src").withColumns({"at_x": F.col("sx"), "at_y": F.col("sy")}), _offsets(sure=False))
    apart = ends.join(joined.withColumnRenamed("square", "dst"), ["sx", "sy"]).where("src < dst").select("src", "dst", "at_x", "at_y", "sx", "sy")
    left = core.select(F.col("sx").alias("at_x"), F.col("sy").alias("at_y"), F.col("x").alias("left_x"), F.col("y").alias("left_y"))
    pairs = apart.join(left, ["at_x", "at_y"]).join(core.select("sx", "sy", "x", "y"), ["sx", "sy"])
    near = pairs.where(planar_distance(F.col("left_x"), F.col("left_y"), F.col("x"), F.col("y")) <= F.lit(distance))
    labels = _linked(joined, near.select("src", "dst").distinct(), "square")
    located = core.join(labels, ["sx", "sy"]).select("x", "y", "square")
    first = located.groupBy("square").agg(F.min(F.struct("x", "y")).alias("first"))
    return located.join(first, "square").select("x", "y", F.col("first.x").alias("cluster_x"), F.col("first.y").alias("cluster_y"))


def density_clusters(points: DataFrame, distance: float, share: float) -> DataFrame:
    """One row per distinct location of `points` (x, y): `x, y, pickups, kind, cluster_x, cluster_y`.

    `kind` is core if at least `share` of all points lie within `distance` of the location, border if a core
    location does, else noise. Core locations within `distance` of each other share a cluster; a border location
    joins the nearest core location, the first by x and y among equals. A cluster is named by its first core location.
    Locations over a trillion squares away from (0, 0), where coordinates are too coarse for it, are judged alone.
    """
    if not valid_distance(distance):
        raise ValueError("the distance must be a finite number above zero")
    ensure_checkpoint_dir(points.sparkSession)
    side = F.lit(float(distance) / SQUARES_PER_DISTANCE)
    locations = points.where("x is not null and y is not null").groupBy("x", "y").agg(F.count("*").alias("pickups"))
    placed = locations.withColumns({"sx": F.floor(F.col("x") / side), "sy": F.floor(F.col("y") / side)})
    known = placed.checkpoint()
    needed = known.agg((F.sum("pickups") * F.lit(float(share))).alias("needed"))
    is_far = (F.abs("sx") > FAR_SQUARE) | (F.abs("sy") > FAR_SQUARE)
    placed = known.where(~is_far)
    core = _clustered(_core_locations(placed, float(distance), needed).checkpoint(), float(distance))
    lone = attach_one_row(known.where(is_far), needed).where("pickups >= needed")
    core = core.unionByName(lone.select("x", "y", F.col("x").alias("cluster_x"), F.col("y").alias("cluster_y"))).checkpoint()
    others = known.select("x", "y", "pickups").join(core.select("x", "y"), ["x", "y"], "left_anti")
    ends = others.select(F.col("x").alias("left_x"), F.col("y").alias("left_y"), "pickups")
    cores = core.select(F.col("x").alias("right_x"), F.col("y").alias("right_y"), F.lit(1).cast("long").alias("one"))
    reach = distance_join(ends, cores, distance, keep="nearest").select(
        F.col("left_x").alias("x"), F.col("left_y").alias("y"), F.col("right_x").alias("core_x"), F.col("right_y").alias("core_y")
    )
    named = core.select(F.col("x").alias("core_x"), F.col("y").alias("core_y"), "cluster_x", "cluster_y")
    nearest = reach.join(named, ["core_x", "core_y"]).select("x", "y", F.struct("cluster_x", "cluster_y").alias("_core"))
    cluster = [F.col(f"_core.{c}").alias(c) for c in ("cluster_x", "cluster_y")]
    kind = F.when(F.col("_core").isNull(), "noise").otherwise("border").alias("kind")
    rest = others.join(nearest, ["x", "y"], "left").select("x", "y", "pickups", kind, *cluster)
    counted = known.select("x", "y", "pickups").join(core, ["x", "y"])
    return rest.unionByName(counted.select("x", "y", "pickups", F.lit("core").alias("kind"), "cluster_x", "cluster_y"))
