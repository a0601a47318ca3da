"""Trip pickups filtered by place and time."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.sql import register_sql_functions
from hotgrid.operators.filters import contains_expr, within_expr
from hotgrid.operators.trips import one_row_per_line_id, valid_pickups
from hotgrid.sources.tables import read_trip_lines

DEFAULT_WINDOW = "-74.0,40.74,-73.97,40.77"
DEFAULT_START = dt.datetime(2009, 1, 10)
DEFAULT_END = dt.datetime(2009, 1, 17)
DEFAULT_CENTRE = "-73.985,40.755"


def pickups_in_window(spark: SparkSession, data_dir: str, rectangle: str = DEFAULT_WINDOW,
                      start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Distinct pickups inside `rectangle` with start <= pickup_time < end."""
    pickups = valid_pickups(read_trip_lines(spark, data_dir)).select("line_id", "pickup_time", "x", "y")
    in_time = (F.col("pickup_time") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("pickup_time") < F.lit(end).cast("timestamp_ntz")
    )
    return one_row_per_line_id(pickups.where(in_time & contains_expr(rectangle)))


def pickups_near_point_daily(spark: SparkSession, data_dir: str, point: str = DEFAULT_CENTRE,
                             distance: float = 0.005) -> DataFrame:
    """Pickups within `distance` of `point` per pickup date; every row counts, copies included."""
    pickups = valid_pickups(read_trip_lines(spark, data_dir)).select("pickup_time", "x", "y")
    near = pickups.where(within_expr(point, distance))
    return near.groupBy(F.to_date("pickup_time").alias("pickup_date")).agg(F.count(F.lit(1)).alias("pickups"))


def sql_cell_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell of every distinct trip line, valid or not, computed in SQL text by the registered functions."""
    register_sql_functions(spark)
    view = f"trip_lines_{uuid.uuid4().hex[:8]}"
    read_trip_lines(spark, data_dir).dropDuplicates(["line_id"]).createOrReplaceTempView(view)
    return spark.sql(
        f"""SELECT line_id, CalculateX(get(fields, 5)) AS x, CalculateY(get(fields, 5)) AS y, CalculateZ(get(fields, 1)) AS z
        FROM (SELECT line_id, split(line, ';', -1) AS fields FROM {view})"""
    )
