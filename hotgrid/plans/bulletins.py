"""The hot-cell ranking after each arrival date, kept current from the new lines alone.

A date's lines are counted once. What they add to each cell and to the block around it
is stored as that date's partition, so merging a date again replaces its partition and
counts nothing twice. Rankings are summed up from these changes, which are at most one
row per date and grid cell, never from earlier lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid
from hotgrid.operators.hotcells import (
    assign_cells,
    block_changes,
    cell_counts,
    clip_cells,
    gi_star,
    grid_block_size,
    grid_cells,
    top_cells_per_group,
)
from hotgrid.operators.joins import attach_one_row
from hotgrid.operators.trips import valid_pickups
from hotgrid.sources.storage import fresh_dir, read_parquet_if_exists
from hotgrid.sources.tables import read_trip_lines

CHANGES_SCHEMA = "x int, y int, z int, points_in_cell long, sum_wx long, as_of date"


def merge_arrivals(trips: DataFrame, table_dir: str, grid: Grid = NYC_GRID) -> None:
    """Store what the lines of each arrival date in `trips` add; `trips` holds all lines of its dates.

    A row without a cell marks each date, so dates without pickups are known too. Lines without an
    arrival time belong to no date.
    """
    dated = trips.withColumn("as_of", F.to_date("received_at")).where(F.col("as_of").isNotNull())
    cells = assign_cells(valid_pickups(dated).select("as_of", "pickup_time", "x", "y"), grid)
    changes = block_changes(cell_counts(clip_cells(cells, grid), ["as_of"]), grid, ["as_of"])
    nothing = [F.lit(None).cast("int").alias(a) for a in ("x", "y", "z")] + [
        F.lit(0).cast("long").alias(a) for a in ("points_in_cell", "sum_wx")
    ]
    marks = dated.select("as_of").distinct().select(*nothing, "as_of")
    (
        changes.select(*marks.columns).unionByName(marks).repartition("as_of").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(table_dir)
    )


def bulletins(spark: SparkSession, table_dir: str, since: dt.date | None = None, k: int = 50, grid: Grid = NYC_GRID) -> DataFrame:
    """`as_of, rank, x, y, z, g_score`: the `k` hottest cells by standard Gi* after each merged date from `since` on.

    Dates up to which the grid holds no pickup give no rows.
    """
    changes = read_parquet_if_exists(spark, table_dir, CHANGES_SCHEMA)
    dates = changes.select("as_of").distinct()
    if since is not None:
        dates = dates.where(F.col("as_of") >= F.lit(since))
    # One row per date. Everything before the first date asked for is step 0.
    steps = dates.withColumn("step", F.row_number().over(Window.orderBy("as_of")))
    stepped = changes.where(F.col("x").isNotNull()).join(F.broadcast(steps), "as_of", "left")
    added = [F.sum(c).alias(c) for c in ("points_in_cell", "sum_wx")]
    empty = grid_cells(spark, grid).select("*", F.lit(0).alias("step"), *[F.lit(0).cast("long").alias(c) for c in ("points_in_cell", "sum_wx")])
    per_step = (
        stepped.select("x", "y", "z", F.coalesce("step", F.lit(0)).alias("step"), "points_in_cell", "sum_wx")
        .unionByName(empty).groupBy("x", "y", "z", "step").agg(*added)
    )
    ordered = Window.partitionBy("x", "y", "z").orderBy("step")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = per_step.select(
        "x", "y", "z", "step", F.col("points_in_cell").alias("new"),
        F.sum("points_in_cell").over(so_far).alias("held"),
        F.sum("sum_wx").over(so_far).alias("sum_wx"),
        F.lead("step").over(ordered).alias("next_step"),
    )
    # The moments of all cells follow from what each date adds to the sum and to the sum of squares.
    growth = sums.groupBy("step").agg(
        F.sum("new").alias("total"), F.sum(F.col("held") * F.col("held") - (F.col("held") - F.col("new")) * (F.col("held") - F.col("new"))).alias("squares")
    )
    all_steps = growth.join(F.broadcast(steps), "step", "full")
    by_step = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = float(grid.cells)
    mean = F.col("total") / F.lit(n)
    moments = all_steps.select("step", "as_of", *[F.sum(c).over(by_step).cast("double").alias(c) for c in ("total", "squares")]).where(
        F.col("as_of").isNotNull() & (F.col("total") > 0)
    ).select("step", "as_of", mean.alias("mean"), F.sqrt(F.greatest(F.col("squares") / F.lit(n) - mean * mean, F.lit(0.0))).alias("std_dev"))

    # Among blocks of one size the score rises with the sum, so each size's best `k` are found before any is scored.
    last = F.coalesce(F.col("next_step") - 1, F.col("steps"))
    first = F.greatest(F.col("step"), F.lit(1))
    count = steps.agg(F.count("*").cast("int").alias("steps"))
    current = attach_one_row(sums, count).where(last >= first).select(
        "x", "y", "z", "sum_wx", grid_block_size(grid).alias("w"), F.explode(F.sequence(first, last)).alias("step")
    )
    best = Window.partitionBy("step", "w").orderBy(F.desc("sum_wx"), "x", "y", "z")
    candidates = current.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k)
    score = gi_star(F.col("sum_wx"), F.col("w"), F.col("mean"), F.col("std_dev"), grid.cells)
    scored = candidates.join(F.broadcast(moments), "step").select("as_of", "x", "y", "z", score.alias("g_score"))
    return top_cells_per_group(scored, ["as_of"], k).select("as_of", "rank", "x", "y", "z", "g_score")


def hot_cell_bulletins(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every arrival date and return the 50 hottest cells after each."""
    table = table_dir or fresh_dir(spark, "hot_cell_changes")
    merge_arrivals(read_trip_lines(spark, data_dir), table)
    return bulletins(spark, table)
