"""Space-time cell counts and Getis-Ord hot-spot scores.

The heavy step is turning trips into cell counts: a scan, a parse and a
partial (map-side) aggregation, so only one row per cell and task crosses the
shuffle. Everything after it works on at most one row per grid cell, a size
set by the grid and not by the number of trips.

Two statistics are offered:

* `gi_star_as_coded`: moments over the occupied cells only (sample standard
  deviation), W counting the occupied cells of the 3x3x3 block, and only
  occupied cells scored.
* `gi_star_full_grid`: the standard Gi* of Ord and Getis (1995) with empty
  cells counting as zero: population moments over all N cells, W the in-grid
  cells of the block, and every cell scored.

Both use G = (sum_wx - mean * W) / (S * sqrt((N * W - W * W) / (N - 1))).
An optional list of `by` columns scores each group (for example each month)
on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, NYC_GRID_DAY_OF_YEAR, Grid, cell_index
from hotgrid.operators.joins import attach_one_row

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def assign_cells(pickups: DataFrame, grid: Grid = NYC_GRID, x: str = "x", y: str = "y",
                 ts: str = "pickup_time") -> DataFrame:
    """Replace the pickup coordinates `x, y` by integer cell indexes and add `z`."""
    return (
        pickups.withColumn(x, cell_index(F.col(x), grid.step))
        .withColumn(y, cell_index(F.col(y), grid.step))
        .withColumn("z", grid.time_index(F.col(ts)))
    )


def assign_cells_by_day_of_year(pickups: DataFrame, x: str = "x", y: str = "y", ts: str = "pickup_time") -> DataFrame:
    """`assign_cells` on the day-of-year grid: z runs 1..366, so months stay apart."""
    return assign_cells(pickups, NYC_GRID_DAY_OF_YEAR, x, y, ts)


def cells_in_order(cells: DataFrame) -> DataFrame:
    """Cells sorted by z, then y, then x (a range-partitioned sort, for ordered output files)."""
    return cells.orderBy("z", "y", "x")


def neighbor_pairs(cells: DataFrame) -> DataFrame:
    """Pairs `x, y, z, nx, ny, nz` of cells at most 1 apart on each axis, each cell with itself included.

    Every cell probes its 27 neighbour keys and an equi-join on (x, y, z)
    finds the ones present: a hash join instead of a nested loop over pairs.
    """
    keys = cells.select("x", "y", "z")
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _OFFSETS])
    probes = keys.select("x", "y", "z", F.explode(offsets).alias("o")).select(
        "x", "y", "z",
        (F.col("x") + F.col("o.dx")).alias("nx"),
        (F.col("y") + F.col("o.dy")).alias("ny"),
        (F.col("z") + F.col("o.dz")).alias("nz"),
    )
    present = keys.select(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"))
    return probes.join(present, ["nx", "ny", "nz"]).select("x", "y", "z", "nx", "ny", "nz")


def clip_cells(cells: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Keep rows whose cell lies inside the grid, bounds inclusive."""
    return cells.where(grid.contains(F.col("x"), F.col("y"), F.col("z")))


def cell_counts(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Points per occupied cell: `[by...], x, y, z, points_in_cell`."""
    keys = [*(by or []), "x", "y", "z"]
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("points_in_cell"))


def cell_moments(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Over occupied cells: `cells`, `mean` and sample `std_dev` of the counts.

    With no cells there is one row with null moments (none per group with `by`).
    """
    aggs = [
        F.count(F.lit(1)).alias("cells"),
        F.avg("points_in_cell").alias("mean"),
        F.stddev_samp("points_in_cell").alias("std_dev"),
    ]
    if by:
        return counts.groupBy(*by).agg(*aggs)
    return counts.agg(*aggs)


def cell_moments_full_grid(counts: DataFrame, grid: Grid = NYC_GRID, by: list[str] | None = None) -> DataFrame:
    """Over all grid cells, empty ones counting zero: `total`, `mean`, population `std_dev`.

    Only occupied cells are read; the empty ones enter through N. With no
    pickups the total is 0 and both moments are 0.
    """
    n = float(grid.cells)
    sums = [
        F.coalesce(F.sum("points_in_cell"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.col("points_in_cell") * F.col("points_in_cell")), F.lit(0)).cast("double").alias("_sumsq"),
    ]
    agg = counts.groupBy(*by).agg(*sums) if by else counts.agg(*sums)
    mean = F.col("total").cast("double") / F.lit(n)
    return agg.select(
        *(by or []),
        "total",
        mean.alias("mean"),
        F.sqrt(F.greatest(F.col("_sumsq") / F.lit(n) - mean * mean, F.lit(0.0))).alias("std_dev"),
    )


def _spread_to_neighbours(counts: DataFrame, by: list[str]) -> DataFrame:
    """Each occupied cell's count, sent to the 27 cells of its block (itself included)."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _OFFSETS])
    spread = counts.select(*by, "x", "y", "z", "points_in_cell", F.explode(offsets).alias("o"))
    return spread.select(
        *by,
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
        "points_in_cell",
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("is_self"),
    )


def _block_sums(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per cell reached by any block: `w`, `sum_wx`, `points_in_cell` (its own count) and `_occupied`."""
    spread = _spread_to_neighbours(counts, by)
    return spread.groupBy(*by, "x", "y", "z").agg(
        F.count(F.lit(1)).alias("w"),
        F.sum("points_in_cell").alias("sum_wx"),
        F.sum(F.when(F.col("is_self"), F.col("points_in_cell")).otherwise(F.lit(0))).alias("points_in_cell"),
        F.max("is_self").alias("_occupied"),
    )


def neighborhood_sums(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per occupied cell: `w`, the occupied cells in its 3x3x3 block, and `sum_wx`, their points.

    One aggregation, no self-join: every count is sent to the 27 cells it
    borders and summed there; cells that receive their own count are the
    occupied ones. z does not wrap around.
    """
    by = by or []
    sums = _block_sums(counts, by).where(F.col("_occupied"))
    return sums.select(*by, "x", "y", "z", "w", "sum_wx")


def gi_star(sum_wx: Column, w: Column, mean: Column, s: Column, n: float) -> Column:
    """G = (sum_wx - mean*W) / (S * sqrt((N*W - W*W) / (N - 1))); null when S or the root is not positive."""
    wd = w.cast("double")
    nn = F.lit(float(n))
    variance = (nn * wd - wd * wd) / (nn - F.lit(1.0))
    return F.when((s > 0) & (variance > 0), (sum_wx - mean * wd) / (s * F.sqrt(variance)))


def gi_star_as_coded(counts: DataFrame, grid: Grid = NYC_GRID, by: list[str] | None = None) -> DataFrame:
    """Score every occupied cell with moments over the occupied cells: `[by...], x, y, z, g_score`.

    The moments are aggregated from the same block sums that carry each
    cell's own count, so the counts feed a single plan branch and the trips
    behind them are read once.
    """
    by = by or []
    sums = _block_sums(counts, by).where(F.col("_occupied")).drop("_occupied")
    moments = cell_moments(sums, by)
    scored = sums.join(moments, by) if by else attach_one_row(sums, moments)
    return scored.select(
        *by, "x", "y", "z",
        gi_star(F.col("sum_wx"), F.col("w"), F.col("mean"), F.col("std_dev"), grid.cells).alias("g_score"),
    )


def grid_cells(spark: SparkSession, grid: Grid = NYC_GRID) -> DataFrame:
    """Every cell of the grid as `x, y, z`, generated in parallel from a range."""
    nx, ny, nz = grid.shape
    cid = F.col("id")
    return spark.range(grid.cells).select(
        (F.lit(grid.x_range[0]) + (cid / F.lit(ny * nz)).cast("long")).cast("int").alias("x"),
        (F.lit(grid.y_range[0]) + ((cid / F.lit(nz)).cast("long") % F.lit(ny))).cast("int").alias("y"),
        (F.lit(grid.z_range[0]) + (cid % F.lit(nz))).cast("int").alias("z"),
    )


def grid_block_size(grid: Grid = NYC_GRID, x: str = "x", y: str = "y", z: str = "z") -> Column:
    """In-grid cells of the 3x3x3 block around a cell, itself included: 27 inside, 8 in a corner."""
    def extent(c: str, lo: int, hi: int) -> Column:
        return F.least(F.col(c) + 1, F.lit(hi)) - F.greatest(F.col(c) - 1, F.lit(lo)) + 1

    return (
        extent(x, *grid.x_range) * extent(y, *grid.y_range) * extent(z, *grid.z_range)
    ).cast("long")


def grid_neighbor_counts(cells: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Add `neighbors`: in-grid cells adjacent to each cell, itself excluded (26, 17, 11 or 7)."""
    return cells.withColumn("neighbors", grid_block_size(grid) - F.lit(1))


def full_grid_sums(spark: SparkSession, counts: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Every grid cell with `points_in_cell` and `sum_wx` (points in its block), zeros for empty cells.

    The grid itself and the counts spread to their neighbours (the cell's own
    count arriving with offset zero) are unioned and summed per cell: one
    aggregation, no joins, and a single consumer of the counts.
    """
    empty = grid_cells(spark, grid).select("x", "y", "z", F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("s"))
    spread = _spread_to_neighbours(counts, []).where(grid.contains(F.col("x"), F.col("y"), F.col("z")))
    near = spread.select(
        "x", "y", "z",
        F.when(F.col("is_self"), F.col("points_in_cell")).otherwise(F.lit(0)).cast("long").alias("p"),
        F.col("points_in_cell").cast("long").alias("s"),
    )
    return (
        empty.unionByName(near)
        .groupBy("x", "y", "z")
        .agg(F.sum("p").alias("points_in_cell"), F.sum("s").alias("sum_wx"))
    )


def block_changes(counts: DataFrame, grid: Grid = NYC_GRID, by: list[str] | None = None) -> DataFrame:
    """What `counts` add to the grid: `[by...], x, y, z, points_in_cell, sum_wx` for each cell whose block they touch."""
    by = by or []
    near = _spread_to_neighbours(counts, by).where(grid.contains(F.col("x"), F.col("y"), F.col("z")))
    own = F.sum(F.when(F.col("is_self"), F.col("points_in_cell")).otherwise(F.lit(0)))
    return near.groupBy(*by, "x", "y", "z").agg(own.alias("points_in_cell"), F.sum("points_in_cell").alias("sum_wx"))


def gi_star_full_grid(spark: SparkSession, counts: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Standard Gi* for every grid cell: `x, y, z, g_score, points_in_cell`.

    `counts` must already be clipped to the grid. The moments are aggregated
    from the per-cell sums themselves, so the counts are consumed once.
    """
    sums = full_grid_sums(spark, counts, grid)
    moments = cell_moments_full_grid(sums, grid)
    w = grid_block_size(grid)
    scored = attach_one_row(sums, moments)
    return scored.select(
        "x", "y", "z",
        gi_star(F.col("sum_wx"), w, F.col("mean"), F.col("std_dev"), grid.cells).alias("g_score"),
        "points_in_cell",
    )


def top_cells(scores: DataFrame, k: int = 50) -> DataFrame:
    """The `k` highest scores, descending, ties by x, y, z; null scores last."""
    return scores.orderBy(F.desc_nulls_last("g_score"), "x", "y", "z").limit(k)


def top_cells_per_group(scores: DataFrame, by: list[str], k: int = 50) -> DataFrame:
    """The `k` highest scores within each group of `by`, with `rank` 1..k."""
    order = Window.partitionBy(*by).orderBy(F.desc_nulls_last("g_score"), "x", "y", "z")
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)
