"""Typed readers for the project's Parquet tables.

Each reader pins the schema it relies on, so a scan reads only the needed
columns and a streaming reader can be built from the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDMARKS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("point", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

POSTAL_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("rectangle", T.StringType()),
    ]
)

TAXI_ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_row", T.LongType()),
        T.StructField("rectangle", T.StringType()),
    ]
)

TASK_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("app", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS = {
    "trip_lines": TRIP_LINES_SCHEMA,
    "landmarks": LANDMARKS_SCHEMA,
    "postal_areas": POSTAL_AREAS_SCHEMA,
    "taxi_zones": TAXI_ZONES_SCHEMA,
    "task_requests": TASK_REQUESTS_SCHEMA,
}

# What each table holds, for entry points that accept table names as arguments.
POINT_TABLES = ("landmarks",)
RECTANGLE_TABLES = ("postal_areas", "taxi_zones")
TRIP_TABLES = ("trip_lines",)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from folder `data_dir` with its pinned schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


def read_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landmarks")


def read_postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postal_areas")


def read_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def read_task_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_requests")
