"""Incremental hot-zone table maintained by one batch run per arrival date.

Each run counts one arrival date's trip lines per zone text and writes them
as that date's partition of a counts table, replacing only that partition
(dynamic partition overwrite). The partitions present are the record of
merged dates: rerunning a date after a stop replaces its partition and adds
nothing twice, and dates may be merged in any order. The hot-zone result is
the sum over partitions, a table of at most (zones x dates) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.operators.trips import pickup_points
from hotgrid.operators.zones import count_in_zones
from hotgrid.plans.hotzones import hot_zones
from hotgrid.sources.storage import fresh_dir, read_parquet_if_exists
from hotgrid.sources.tables import read_taxi_zones, read_trip_lines

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rectangle", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("arrival_date", T.DateType()),
    ]
)


def _arrival_date():
    return F.to_date(F.col("received_at"))


def _write_partitions(counts: DataFrame, table_dir: str) -> None:
    # One file per date: the counts of a date are at most one row per zone.
    (
        counts.repartition("arrival_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date")
        .parquet(table_dir)
    )


def _merge_marks(dates: DataFrame) -> DataFrame:
    """A row without a zone per merged date, which records it and replaces old counts even if it has no pickups."""
    return dates.select(F.lit(None).cast("string").alias("rectangle"), F.lit(0).cast("long").alias("count"), "arrival_date")


def merge_arrival_date(trips: DataFrame, zones: DataFrame, table_dir: str, arrival_date: dt.date) -> None:
    """Count one arrival date's lines per zone text and upsert them as that date's partition."""
    todays = trips.where(_arrival_date() == F.lit(arrival_date))
    counts = hot_zones(todays, zones).withColumn("arrival_date", F.lit(arrival_date))
    date = trips.sparkSession.range(1).select(F.lit(arrival_date).alias("arrival_date"))
    _write_partitions(counts.unionByName(_merge_marks(date)), table_dir)


def merge_all_arrival_dates(trips: DataFrame, zones: DataFrame, table_dir: str) -> None:
    """Backfill: the partitions of every arrival date in one job, identical to per-date runs."""
    dated = trips.withColumn("arrival_date", _arrival_date())
    points = pickup_points(dated).select("x", "y", "arrival_date")
    counts = count_in_zones(points, zones.select("zone_row", "rectangle"), ["arrival_date"])
    marks = _merge_marks(dated.select("arrival_date").distinct())
    _write_partitions(counts.select("rectangle", "count", "arrival_date").unionByName(marks), table_dir)


def merged_dates(spark: SparkSession, table_dir: str) -> list[dt.date]:
    """Arrival dates already merged into the table."""
    table = read_parquet_if_exists(spark, table_dir, DAILY_COUNTS_SCHEMA)
    return sorted(r["arrival_date"] for r in table.select("arrival_date").distinct().collect())


def zone_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running hot-zone table: `rectangle, count` summed over the merged dates."""
    table = read_parquet_if_exists(spark, table_dir, DAILY_COUNTS_SCHEMA)
    return table.where(F.col("rectangle").isNotNull()).groupBy("rectangle").agg(F.sum("count").cast("long").alias("count"))


def hot_zone_counts_daily_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every arrival date's counts and return the totals."""
    trips = read_trip_lines(spark, data_dir)
    zones = read_taxi_zones(spark, data_dir)
    table = table_dir or fresh_dir(spark, "hot_zone_daily")
    merge_all_arrival_dates(trips, zones, table)
    return zone_totals(spark, table)
