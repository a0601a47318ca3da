"""Daily pickup forecast for every spatial cell of the study grid.

The model is a seasonal level: each cell's average daily pickups over the
last `window_days` days of history, times the city-wide weight of the
forecast day's weekday (that weekday's average daily total over the same
days, divided by the average daily total). Everything is an aggregation over
daily cell counts, whose size is bounded by cells x days, not by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid, cell_index
from hotgrid.operators.joins import attach_one_row
from hotgrid.operators.trips import valid_pickups
from hotgrid.sources.tables import read_trip_lines


def daily_cell_counts(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Pickups per spatial cell (x, y) and pickup date, inside the grid's x and y ranges."""
    pickups = valid_pickups(trips).select(
        cell_index(F.col("x"), grid.step).alias("x"),
        cell_index(F.col("y"), grid.step).alias("y"),
        F.to_date("pickup_time").alias("pickup_date"),
    )
    inside = F.col("x").between(*grid.x_range) & F.col("y").between(*grid.y_range)
    return pickups.where(inside).groupBy("x", "y", "pickup_date").agg(F.count(F.lit(1)).alias("pickups"))


def spatial_cells(spark: SparkSession, grid: Grid = NYC_GRID) -> DataFrame:
    nx, ny, _ = grid.shape
    cid = F.col("id")
    return spark.range(nx * ny).select(
        (F.lit(grid.x_range[0]) + F.floor(cid / F.lit(ny))).cast("int").alias("x"),
        (F.lit(grid.y_range[0]) + cid % F.lit(ny)).cast("int").alias("y"),
    )


def forecast_cells(spark: SparkSession, daily: DataFrame, horizon: int = 7, half_life_days: float = 14.0,
                   until=None, grid: Grid = NYC_GRID) -> DataFrame:
    """`x, y, forecast_date, predicted_pickups` for each grid cell and each of `horizon` days.

    History ends at `until` (a date; default the last date with pickups). All of it
    counts, a day half as much as one `half_life_days` later; days without pickups
    count as zero.
    """
    last = F.max("pickup_date") if until is None else F.lit(until).cast("date")
    end = daily.agg(last.alias("_end"), F.min("pickup_date").alias("_start"))
    fade = 0.5 ** (1.0 / half_life_days)
    # What the weights of all days sum up to, days without pickups included.
    all_days = (1 - F.pow(F.lit(fade), F.datediff("_end", "_start") + 1)) / (1 - fade)
    history = (
        attach_one_row(daily, end)
        .where(F.col("pickup_date") <= F.col("_end"))
        .withColumn("_weight", F.pow(F.lit(fade), F.datediff("_end", "pickup_date")))
        .withColumn("_share", F.col("pickups") * F.col("_weight") / all_days)
    )
    level = history.groupBy("x", "y").agg(F.sum("_share").alias("level"))
    totals = history.groupBy("pickup_date").agg(
        F.sum("_share").alias("share"), F.sum(F.col("pickups") * F.col("_weight")).alias("total"), F.max("_weight").alias("_weight")
    )
    overall = totals.agg(F.sum("share").alias("_mean"))
    weekday = attach_one_row(
        totals.groupBy(F.dayofweek("pickup_date").alias("weekday")).agg(
            F.sum("total").alias("_sum"), F.sum("_weight").alias("_days")
        ),
        overall,
    ).select("weekday", F.when(F.col("_mean") > 0, F.col("_sum") / F.col("_days") / F.col("_mean")).alias("weight"))
    days = end.where(F.col("_end").isNotNull()).select(F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("forecast_date"))
    days = days.withColumn("weekday", F.dayofweek("forecast_date")).join(F.broadcast(weekday), "weekday", "left")
    cells = spatial_cells(spark, grid).join(level, ["x", "y"], "left")
    # Every cell gets every forecast day; the day list has `horizon` rows, a proven bound.
    grid_days = cells.withColumn("_k", F.lit(1)).join(F.broadcast(days.withColumn("_k", F.lit(1))), "_k").drop("_k")
    return grid_days.select(
        "x", "y", "forecast_date",
        (F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(F.col("weight"), F.lit(1.0))).alias("predicted_pickups"),
    )


def cell_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Forecast the next `horizon` days' pickups for every spatial cell of the study grid."""
    return forecast_cells(spark, daily_cell_counts(read_trip_lines(spark, data_dir)), horizon)


def forecast_error(spark: SparkSession, daily: DataFrame, until, horizon: int = 7, grid: Grid = NYC_GRID) -> DataFrame:
    """Mean absolute error of the forecast made at `until` against the held-out next `horizon` days,
    next to the error of a flat forecast (the cell's mean over all history up to `until`)."""
    predicted = forecast_cells(spark, daily.where(F.col("pickup_date") <= F.lit(until)), horizon, until=until, grid=grid)
    actual = daily.select("x", "y", F.col("pickup_date").alias("forecast_date"), "pickups")
    scored = predicted.join(actual, ["x", "y", "forecast_date"], "left").fillna(0, ["pickups"])
    history = daily.where(F.col("pickup_date") <= F.lit(until))
    span = history.agg(F.countDistinct("pickup_date").alias("_days"))
    flat = attach_one_row(history.groupBy("x", "y").agg(F.sum("pickups").alias("_s")), span).select(
        "x", "y", (F.col("_s") / F.col("_days")).alias("flat")
    )
    scored = scored.join(flat, ["x", "y"], "left").fillna(0.0, ["flat"])
    return scored.agg(
        F.avg(F.abs(F.col("predicted_pickups") - F.col("pickups"))).alias("model_mae"),
        F.avg(F.abs(F.col("flat") - F.col("pickups"))).alias("flat_mae"),
    )
