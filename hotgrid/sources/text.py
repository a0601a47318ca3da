"""Readers for the headerless text files the command-line tasks exchange.

A point file holds one `x,y` per line, a rectangle file one `x1,y1,x2,y2`
per line, and a trip file one ';'-separated record per line. Each file is
read as whole lines, so the commas inside a point stay in one field; the
typed columns come from the same expressions the Parquet tables use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import with_point, with_rectangle_box


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """One row per text line of the file(s) at `path`, in column `column`."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_point_file(spark: SparkSession, path: str) -> DataFrame:
    """Point file as `point_id, point, x, y`; ids are unique but not consecutive."""
    df = read_lines(spark, path, "point").withColumn("point_id", F.monotonically_increasing_id())
    return with_point(df.select("point_id", "point"), "point")


def read_rectangle_file(spark: SparkSession, path: str, normalize: bool = False) -> DataFrame:
    """Rectangle file as `area_id, rectangle, min_x, min_y, max_x, max_y`."""
    df = read_lines(spark, path, "rectangle").withColumn("area_id", F.monotonically_increasing_id())
    return with_rectangle_box(df.select("area_id", "rectangle"), "rectangle", normalize=normalize)


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Trip file as `line_id, line`, ready for the trip-line parsers."""
    df = read_lines(spark, path, "line").withColumn("line_id", F.monotonically_increasing_id())
    return df.select("line_id", "line")
