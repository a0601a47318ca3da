"""Clustering jobs: contiguous hot spots on the cell grid, and chains of nearby landmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, NYC_GRID_DAY_OF_YEAR, Grid
from hotgrid.operators.components import connected_components
from hotgrid.operators.density import density_clusters
from hotgrid.operators.hotcells import neighbor_pairs
from hotgrid.operators.joins import distance_join, valid_distance
from hotgrid.operators.trips import pickup_points
from hotgrid.plans.hotcells import significant_hot_cells
from hotgrid.plans.spatial import typed_points
from hotgrid.sources.storage import ensure_checkpoint_dir
from hotgrid.sources.tables import read_landmarks, read_trip_lines

def _cell_id(grid: Grid, x, y, z):
    """A long that orders cells by x, then y, then z."""
    _, ny, nz = grid.shape
    return ((x.cast("long") - grid.x_range[0]) * ny + (y - grid.y_range[0])) * nz + (z - grid.z_range[0])


def _cell_from_id(grid: Grid, cid):
    _, ny, nz = grid.shape
    return (
        (F.floor(cid / F.lit(ny * nz)) + grid.x_range[0]).cast("int"),
        (F.floor(cid / F.lit(nz)) % ny + grid.y_range[0]).cast("int"),
        (cid % nz + grid.z_range[0]).cast("int"),
    )


def cell_clusters(cells: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Group cells (`x, y, z, points_in_cell`) into clusters of cells touching in x, y and z.

    Adds `cluster_x, cluster_y, cluster_z` (the cluster's first cell in x, y,
    z order), `cluster_cells` and `cluster_points`.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    # Materialized once: the cells feed the edges, the labels and the sizes.
    ids = cells.withColumn("cid", _cell_id(grid, F.col("x"), F.col("y"), F.col("z"))).checkpoint(eager=True)
    pairs = neighbor_pairs(ids.select("x", "y", "z"))
    ends = ids.select(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"), F.col("cid").alias("dst"))
    edges = (
        pairs.join(ids.select("x", "y", "z", F.col("cid").alias("src")), ["x", "y", "z"])
        .join(ends, ["nx", "ny", "nz"])
        .where(F.col("src") < F.col("dst"))
        .select("src", "dst")
    )
    labels = connected_components(edges)
    labelled = ids.join(labels, ids["cid"] == labels["node"], "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("cid"))
    )
    sizes = labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("points_in_cell").cast("long").alias("cluster_points")
    )
    cx, cy, cz = _cell_from_id(grid, F.col("component"))
    return labelled.join(sizes, "component").select(
        "x", "y", "z", cx.alias("cluster_x"), cy.alias("cluster_y"), cz.alias("cluster_z"), "cluster_cells", "cluster_points"
    )


def hot_cell_clusters(spark: SparkSession, data_dir: str, grid: Grid = NYC_GRID) -> DataFrame:
    """Significant hot cells (standard Gi* >= 1.96) grouped into contiguous space-time hot spots."""
    cells = significant_hot_cells(spark, data_dir, grid=grid).select("x", "y", "z", "points_in_cell")
    return cell_clusters(cells, grid)


def hot_cell_clusters_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous hot spots on the day-of-year grid, where months stay apart."""
    return hot_cell_clusters(spark, data_dir, NYC_GRID_DAY_OF_YEAR)


def proximity_clusters(points: DataFrame, distance: float) -> DataFrame:
    """Single-linkage clusters of points (`point_id, x, y`) chained by `distance`.

    Two reductions keep the graph small. Rows at one location are one node,
    so repeated points add no edges. And locations in the same grid square of
    side distance/2 are always within `distance` of each other (the square's
    diagonal is about 0.71 x distance), so each square is one node, keyed by
    its smallest point_id; only pairs of squares with at least one close pair
    of locations become edges. Adds `cluster_id` (smallest point_id in the
    cluster) and `cluster_size` (rows in the cluster).
    """
    ensure_checkpoint_dir(points.sparkSession)
    locations = points.groupBy("x", "y").agg(F.min("point_id").alias("loc"), F.count(F.lit(1)).alias("copies"))
    if not valid_distance(distance):
        located = locations.select("x", "y", "copies", F.col("loc").alias("cluster_id"))
    else:
        side = F.lit(float(distance) / 2.0)
        squared = locations.withColumn("sx", F.floor(F.col("x") / side)).withColumn("sy", F.floor(F.col("y") / side))
        squares = squared.groupBy("sx", "sy").agg(F.min("loc").alias("square"))
        placed = squared.join(squares, ["sx", "sy"]).select("x", "y", "copies", "square").checkpoint(eager=True)
        left = placed.select(F.col("square").alias("src"), F.col("x").alias("left_x"), F.col("y").alias("left_y"))
        right = placed.select(F.col("square").alias("dst"), F.col("x").alias("right_x"), F.col("y").alias("right_y"))
        edges = (
            distance_join(left, right, distance)
            .where(F.col("src") < F.col("dst"))
            .select("src", "dst")
            .distinct()
        )
        labels = connected_components(edges)
        located = placed.join(labels, placed["square"] == labels["node"], "left").select(
            "x", "y", "copies", F.coalesce(F.col("component"), F.col("square")).alias("cluster_id")
        )
    sizes = located.groupBy("cluster_id").agg(F.sum("copies").cast("long").alias("cluster_size"))
    return points.join(located.join(sizes, "cluster_id"), ["x", "y"]).select("point_id", "cluster_id", "cluster_size")


def landmark_proximity_clusters(spark: SparkSession, data_dir: str, distance: float = 0.005) -> DataFrame:
    """Landmarks grouped into clusters of points chained together by distance at most `distance`."""
    points = typed_points(read_landmarks(spark, data_dir)).select("point_id", "x", "y")
    return proximity_clusters(points, distance)


def pickup_density_clusters(spark: SparkSession, data_dir: str, distance: float = 0.0015, share: float = 0.001) -> DataFrame:
    """Pickup hot spots of any shape: places with at least `share` of all pickups within `distance`, chained together."""
    return density_clusters(pickup_points(read_trip_lines(spark, data_dir)).select("x", "y"), distance, share)
