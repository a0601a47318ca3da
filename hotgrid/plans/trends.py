"""Where hot spots emerge, persist or fade: the trend of each grid square's daily Gi* scores."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import Grid
from hotgrid.operators.hotcells import gi_star_full_grid
from hotgrid.plans.hotcells import grid_counts
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_trip_lines

TREND_SCHEMA = "x int, y int, hot_days long, last_hot date, trend_z double, trend string"


def mann_kendall_z(values: np.ndarray) -> float:
    """Mann-Kendall trend statistic, continuity-corrected, with its variance corrected for ties."""
    n = len(values)
    s = sum(int(np.sign(values[i + 1 :] - values[i]).sum()) for i in range(n - 1))
    _, ties = np.unique(values, return_counts=True)
    variance = (n * (n - 1) * (2 * n + 5) - int((ties * (ties - 1) * (2 * ties + 5)).sum())) / 18
    return float((s - np.sign(s)) / np.sqrt(variance)) if variance > 0 else 0.0


def _trend_z(scores: pd.Series) -> pd.Series:
    return scores.map(mann_kendall_z).astype("float64")


def hot_spot_trends(spark: SparkSession, data_dir: str, first_year: int = 2009, last_year: int = 2012,
                    threshold: float = 1.96) -> DataFrame:
    """Every grid square that was ever hot, with its hot days and the trend of its daily scores.

    The time axis is the calendar date, from the first pickup to the last within
    the given years, so a square has a few thousand scores at most. Only squares
    that were hot are tested for a trend.
    """
    epoch = dt.date(1970, 1, 1)
    years = (dt.date(first_year, 1, 1) - epoch).days, (dt.date(last_year, 12, 31) - epoch).days
    grid = Grid(z_range=years, time_axis="date")
    folder = fresh_dir(spark, "daily-cells")
    grid_counts(read_trip_lines(spark, data_dir), grid).write.parquet(folder)
    counts = spark.read.parquet(folder)
    first, last = counts.agg(F.min("z"), F.max("z")).first()
    if first is None:
        return spark.createDataFrame([], TREND_SCHEMA)
    scores = gi_star_full_grid(spark, counts, replace(grid, z_range=(first, last)))
    hot = F.when(F.col("g_score") >= threshold, F.col("z"))
    squares = scores.groupBy("x", "y").agg(
        F.count(hot).alias("hot_days"),
        F.date_from_unix_date(F.max(hot)).alias("last_hot"),
        F.sort_array(F.collect_list(F.struct("z", "g_score"))).alias("days"),
    )
    tested = squares.where("hot_days > 0").withColumn("trend_z", F.pandas_udf(_trend_z, "double")(F.col("days.g_score")))
    trend = F.when(F.col("trend_z") >= 1.96, "rising").when(F.col("trend_z") <= -1.96, "fading").otherwise("steady")
    return tested.select("x", "y", "hot_days", "last_hot", "trend_z", trend.alias("trend"))
