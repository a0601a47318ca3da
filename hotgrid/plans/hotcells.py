"""Hot-cell jobs over the trip-line table: cells, counts, moments and Getis-Ord scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, NYC_GRID_DAY_OF_YEAR, Grid
from hotgrid.operators.cumulative import cumulative_counts
from hotgrid.operators.dedup import first_delivery
from hotgrid.operators.discoveries import false_discovery_cells
from hotgrid.operators.hotcells import (
    assign_cells,
    cell_counts,
    cells_in_order,
    cell_moments,
    cell_moments_full_grid,
    clip_cells,
    gi_star_as_coded,
    gi_star_full_grid,
    neighborhood_sums,
    top_cells,
    top_cells_per_group,
)
from hotgrid.operators.permutations import permutation_test
from hotgrid.operators.surges import surges
from hotgrid.operators.trips import one_row_per_line_id, valid_pickups, with_pickup
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_trip_lines


def _cells(trips: DataFrame, grid: Grid) -> DataFrame:
    pickups = valid_pickups(trips).select("line_id", "pickup_time", "x", "y")
    return assign_cells(pickups, grid).select("line_id", "x", "y", "z", "pickup_time")


def grid_counts(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Pickups per occupied in-grid cell; every row counts, copies included."""
    return cell_counts(clip_cells(_cells(trips, grid), grid))


def pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid pickup's cell: 0.01-degree squares by day of month, not clipped."""
    cells = _cells(read_trip_lines(spark, data_dir), NYC_GRID).select("line_id", "x", "y", "z")
    return one_row_per_line_id(cells)


def pickup_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid pickup's cell with the day of the year as time axis."""
    cells = _cells(read_trip_lines(spark, data_dir), NYC_GRID_DAY_OF_YEAR).select("line_id", "x", "y", "z")
    return one_row_per_line_id(cells)


def clipped_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid pickups whose cell lies inside the study grid."""
    cells = clip_cells(_cells(read_trip_lines(spark, data_dir), NYC_GRID)).select("line_id", "x", "y", "z")
    return one_row_per_line_id(cells)


def pickup_cell_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pickups per occupied cell of the study grid, written as Parquet ordered by z, y, x.

    The files are range-partitioned and sorted, so reading them in name order
    gives the cells in z, y, x order. Returns the written table.
    """
    counts = grid_counts(read_trip_lines(spark, data_dir))
    target = out_dir or fresh_dir(spark, "pickup_cell_counts")
    cells_in_order(counts).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("x", "y", "z", "points_in_cell")


def cell_count_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of occupied cells, mean and sample standard deviation of their counts."""
    return cell_moments(grid_counts(read_trip_lines(spark, data_dir)))


def cell_count_moments_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pickups, mean and population standard deviation over every grid cell."""
    return cell_moments_full_grid(grid_counts(read_trip_lines(spark, data_dir)), NYC_GRID)


def cell_neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells in each occupied cell's 3x3x3 block, and their pickups."""
    return neighborhood_sums(grid_counts(read_trip_lines(spark, data_dir)))


def hot_cell_scores_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord score over occupied cells, for every occupied cell."""
    return gi_star_as_coded(grid_counts(read_trip_lines(spark, data_dir)), NYC_GRID)


def hot_cell_scores_full_grid_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard Gi* for every grid cell, empty ones included."""
    counts = grid_counts(read_trip_lines(spark, data_dir))
    return gi_star_full_grid(spark, counts, NYC_GRID).select("x", "y", "z", "g_score")


def hot_cells(trips: DataFrame, grid: Grid = NYC_GRID, k: int = 50) -> DataFrame:
    """The `k` top cells by the score over occupied cells."""
    return top_cells(gi_star_as_coded(grid_counts(trips, grid), grid), k)


def hot_cell_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 cells with the highest Getis-Ord score over occupied cells, written as one CSV file."""
    target = out_dir or fresh_dir(spark, "hot_cell_analysis")
    write_hot_cells(hot_cells(read_trip_lines(spark, data_dir)), target)
    return read_hot_cells(spark, target)


def hot_cell_analysis_full_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 cells with the highest standard Gi* score, written as one CSV file; empty cells may rank."""
    counts = grid_counts(read_trip_lines(spark, data_dir))
    top = top_cells(gi_star_full_grid(spark, counts, NYC_GRID).select("x", "y", "z", "g_score"), 50)
    target = out_dir or fresh_dir(spark, "hot_cell_analysis_full_grid")
    write_hot_cells(top, target)
    return read_hot_cells(spark, target)


def hot_cell_analysis_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells as above after dropping redelivered and replayed lines.

    Lines are parsed first and only the parsed pickup travels through the
    deduplication shuffle.
    """
    parsed = with_pickup(read_trip_lines(spark, data_dir))
    kept = first_delivery(parsed, carry=("pickup_time", "x", "y"))
    pickups = kept.where(F.col("pickup_time").isNotNull() & F.col("x").isNotNull())
    cells = clip_cells(assign_cells(pickups.select("pickup_time", "x", "y"), NYC_GRID), NYC_GRID)
    return top_cells(gi_star_as_coded(cell_counts(cells), NYC_GRID), 50)


def hot_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells on the day-of-year grid, so months stay apart."""
    return hot_cells(read_trip_lines(spark, data_dir), NYC_GRID_DAY_OF_YEAR)


def hot_cells_per_month(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top 50 cells of each calendar month, each month scored on its own."""
    cells = clip_cells(_cells(read_trip_lines(spark, data_dir), NYC_GRID))
    cells = cells.withColumn("month", F.date_format("pickup_time", "yyyy-MM"))
    scores = gi_star_as_coded(cell_counts(cells, ["month"]), NYC_GRID, ["month"])
    return top_cells_per_group(scores, ["month"], k).select("month", "x", "y", "z", "g_score", "rank")


def significant_hot_cells(spark: SparkSession, data_dir: str, threshold: float = 1.96, grid: Grid = NYC_GRID) -> DataFrame:
    """Grid cells whose standard Gi* is at least `threshold` (1.96: hot at the 95% level)."""
    counts = grid_counts(read_trip_lines(spark, data_dir), grid)
    scores = gi_star_full_grid(spark, counts, grid)
    return scores.where(F.col("g_score") >= F.lit(threshold)).select("x", "y", "z", "g_score", "points_in_cell")


def hot_cells_false_discovery(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Hot cells by standard Gi* of which at most `share` are expected to be hot by chance."""
    scores = gi_star_full_grid(spark, grid_counts(read_trip_lines(spark, data_dir)))
    return false_discovery_cells(scores.select("x", "y", "z", "g_score"), share)


def cumulative_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell with the pickups of all cells up to it on each axis; any block's total follows from eight rows."""
    return cumulative_counts(spark, grid_counts(read_trip_lines(spark, data_dir)))


def hot_cell_permutation_test(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Every grid cell with the chance that as many random cells as its block has hold as many pickups."""
    return permutation_test(spark, grid_counts(read_trip_lines(spark, data_dir)), seed)


def pickup_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's block of cells whose pickups most exceed what its place and its days explain."""
    cells = clip_cells(_cells(read_trip_lines(spark, data_dir), NYC_GRID)).withColumn("month", F.date_format("pickup_time", "yyyy-MM"))
    return surges(cell_counts(cells, ["month"]), "month")


HOT_CELLS_CSV_SCHEMA = "x INT, y INT, z INT, g_score DOUBLE"


def read_hot_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a hot-cell CSV file written by `write_hot_cells`."""
    return spark.read.schema(HOT_CELLS_CSV_SCHEMA).csv(path)


def write_hot_cells(cells: DataFrame, path: str, with_score: bool = True) -> None:
    """Write top cells as one headerless CSV file `x,y,z,g_score` in rank order.

    With `with_score=False` only `x,y,z` are written, still in rank order.
    """
    order = [F.desc_nulls_last("g_score"), "x", "y", "z"]
    ordered = cells.select("x", "y", "z", "g_score").repartition(1).sortWithinPartitions(*order)
    columns = ["x", "y", "z", "g_score"] if with_score else ["x", "y", "z"]
    ordered.select(*columns).write.mode("overwrite").option("header", "false").csv(path)
