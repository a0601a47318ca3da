"""Hot cells tested against random reassignment of the counts to the cells.

The score of a cell assumes that sums of counts are close to normal, which skewed
counts are not. Here a cell's block is compared with blocks of as many cells drawn
at random from the whole grid. Blocks come in a few sizes only, so each size needs
one set of draws, shared by all its cells.

The draws depend on the seed, the size and the number of the draw alone, and cells are
numbered by their place in the grid. The same counts and seed therefore give the same
result on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid
from hotgrid.operators.hotcells import full_grid_sums, grid_block_size
from hotgrid.sources.storage import ensure_checkpoint_dir

# With 100,000 draws, the chance that any p-value of a block size is off by 0.01 is under one in a hundred million.
DRAWS = 100_000


def _cell_number(grid: Grid) -> Column:
    _, ny, nz = grid.shape
    x, y, z = (F.col(a) - F.lit(r[0]) for a, r in (("x", grid.x_range), ("y", grid.y_range), ("z", grid.z_range)))
    return (x.cast("long") * ny + y) * nz + z


def _draw(w: Column, cells: int, seed: int) -> Column:
    """`w` different numbers below `cells`, all sets of them equally likely.

    The i-th step draws from the numbers up to a rising limit, and takes the limit itself if its draw is held already.
    """

    def take(held: Column, limit: Column) -> Column:
        drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("w"), F.col("draw"), limit), limit + 1)
        return F.array_append(held, F.when(F.array_contains(held, drawn), limit).otherwise(drawn))

    return F.aggregate(F.sequence(F.lit(cells) - w, F.lit(cells - 1).cast("long")), F.array().cast("array<bigint>"), take)


def random_block_sums(sizes: DataFrame, counts: DataFrame, seed: int, grid: Grid = NYC_GRID, draws: int = DRAWS) -> DataFrame:
    """`w, sum_wx, draws`: how many of `draws` random sets of `w` cells hold `sum_wx` points, for each `w` of `sizes`."""
    numbered = sizes.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    drawn = numbered.repartition("w", "draw").select("w", "draw", F.explode(_draw(F.col("w"), grid.cells, seed)).alias("cell"))
    held = counts.select(_cell_number(grid).alias("cell"), "points_in_cell")
    sums = drawn.join(held, "cell", "left").groupBy("w", "draw").agg(F.coalesce(F.sum("points_in_cell"), F.lit(0)).alias("sum_wx"))
    return sums.groupBy("w", "sum_wx").agg(F.count("*").alias("draws"))


def permutation_test(spark: SparkSession, counts: DataFrame, seed: int = 0, grid: Grid = NYC_GRID, draws: int = DRAWS) -> DataFrame:
    """Every grid cell with `w`, `sum_wx` and `p_value`; `counts` must be clipped to the grid.

    `w` is the number of in-grid cells in the cell's block and `sum_wx` their points. `p_value` estimates how likely
    `w` random cells hold as many points or more. The block itself counts as one draw, so no p-value is 0.
    """
    ensure_checkpoint_dir(spark)
    held = counts.select("x", "y", "z", "points_in_cell").checkpoint()  # read for the blocks and for the draws
    blocks = full_grid_sums(spark, held, grid).select("x", "y", "z", grid_block_size(grid).alias("w"), "sum_wx").checkpoint()
    drawn = random_block_sums(blocks.select("w").distinct(), held, seed, grid, draws)
    observed = blocks.select("w", "sum_wx", F.lit(0).cast("long").alias("draws")).distinct()
    # Distinct sums only, so a size's window is small however many cells share it.
    totals = observed.unionByName(drawn).groupBy("w", "sum_wx").agg(F.sum("draws").alias("draws"))
    downward = Window.partitionBy("w").orderBy(F.desc("sum_wx")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p_value = (F.sum("draws").over(downward) + 1) / F.lit(draws + 1.0)
    return blocks.join(totals.select("w", "sum_wx", p_value.alias("p_value")), ["w", "sum_wx"]).select(
        "x", "y", "z", "w", "sum_wx", "p_value"
    )
