"""Cumulative counts over a space-time grid.

Each cell holds the points of all cells whose x, y and z are not above its own. The
points of any block of cells then follow from its eight corners, however large the
block is.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid
from hotgrid.operators.hotcells import grid_cells

AXES = ("x", "y", "z")


def cumulative_counts(spark: SparkSession, counts: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Every grid cell with `pickups`, the sum of `points_in_cell` up to it; `counts` must be clipped to the grid.

    One running sum along each axis. Each sum splits the grid by the other two axes,
    so no task holds more than some lines of cells.
    """
    empty = grid_cells(spark, grid).withColumn("points_in_cell", F.lit(0).cast("long"))
    sums = empty.unionByName(counts.select(*AXES, "points_in_cell")).groupBy(*AXES).agg(F.sum("points_in_cell").alias("pickups"))
    for axis in AXES:
        line = Window.partitionBy(*[a for a in AXES if a != axis]).orderBy(axis)
        sums = sums.withColumn("pickups", F.sum("pickups").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return sums.select(*AXES, "pickups")


def block_totals(cumulative: DataFrame, blocks: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """`blocks` (low_x, high_x, low_y, high_y, low_z, high_z, inclusive) with `pickups`, from eight cells at most.

    Parts of a block outside the grid hold nothing; neither does a block whose low end is above its high end.
    """
    ranges = dict(zip(AXES, (grid.x_range, grid.y_range, grid.z_range), strict=True))
    ends = {a: (F.greatest(F.col(f"low_{a}"), F.lit(ranges[a][0])) - 1, F.least(F.col(f"high_{a}"), F.lit(ranges[a][1]))) for a in AXES}
    corners = F.array(*[
        F.struct(*[ends[a][side].alias(a) for a, side in zip(AXES, sides, strict=True)], F.lit((-1) ** sides.count(0)).alias("sign"))
        for sides in product((0, 1), repeat=3)
    ])
    real = F.lit(True)
    for low, high in ends.values():
        real = real & (low < high)
    numbered = blocks.withColumns({"_block": F.monotonically_increasing_id(), "_real": F.coalesce(real, F.lit(False))})
    asked = numbered.withColumn("_corner", F.explode(corners))
    cells = cumulative.select(F.struct(*AXES).alias("_cell"), F.col("pickups").alias("_sum"))
    at = F.struct(*[F.col(f"_corner.{a}").cast("int").alias(a) for a in AXES])
    found = asked.withColumn("_cell", at).join(cells, "_cell", "left")
    total = F.coalesce(F.sum(F.when(F.col("_real"), F.col("_sum") * F.col("_corner.sign"))), F.lit(0)).cast("long")
    return found.groupBy("_block", *blocks.columns).agg(total.alias("pickups")).drop("_block")
