"""Hot-zone jobs: taxi pickups counted per zone rectangle of the zone file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.dedup import first_delivery
from hotgrid.operators.joins import range_join
from hotgrid.operators.trips import one_row_per_line_id, pickup_points, valid_pickups, with_pickup_point
from hotgrid.operators.zones import (
    count_in_zones,
    duplicate_zone_lines as zone_duplicates,
    rank_zones,
    top_zones,
    zone_boxes,
    zone_matches,
    zones_by_rectangle,
)
from hotgrid.sources.sinks import write_single_csv
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_taxi_zones, read_trip_lines


def hot_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """`rectangle, count` for every zone text holding at least one valid pickup; every row counts."""
    points = pickup_points(trips).select("x", "y")
    return count_in_zones(points, zones.select("zone_row", "rectangle"))


HOT_ZONES_CSV_SCHEMA = "rectangle STRING, count BIGINT"


def write_hot_zones(counts: DataFrame, path: str) -> None:
    """One headerless CSV file of `rectangle,count` in rectangle order; the text is quoted."""
    write_single_csv(counts.select("rectangle", "count"), path, order_by=["rectangle"])


def read_hot_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a hot-zone CSV file written by `write_hot_zones`, in file order."""
    return spark.read.schema(HOT_ZONES_CSV_SCHEMA).csv(path)


def hot_zone_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zone texts with their pickup counts, written as one CSV file ordered by rectangle text.

    Returns the written result (a single file, read in order).
    """
    target = out_dir or fresh_dir(spark, "hot_zone_analysis")
    write_hot_zones(hot_zones(read_trip_lines(spark, data_dir), read_taxi_zones(spark, data_dir)), target)
    return read_hot_zones(spark, target)


def hot_zone_analysis_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot zones counting each file line once (redeliveries and replays dropped)."""
    parsed = with_pickup_point(read_trip_lines(spark, data_dir))
    points = first_delivery(parsed, carry=("x", "y")).where(F.col("x").isNotNull()).select("x", "y")
    counts = count_in_zones(points, read_taxi_zones(spark, data_dir).select("zone_row", "rectangle"))
    return zones_by_rectangle(counts)


def hot_zones_by_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zones ranked by pickups, hottest first, written as one CSV file in rank order."""
    ranked = rank_zones(hot_zones(read_trip_lines(spark, data_dir), read_taxi_zones(spark, data_dir)))
    target = out_dir or fresh_dir(spark, "hot_zones_by_count")
    write_single_csv(ranked.select("rectangle", "count", "rank"), target, order_by=["rank"])
    return spark.read.schema("rectangle STRING, count BIGINT, rank INT").csv(target)


def hot_zones_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten zone texts with the most pickups, ranked."""
    counts = hot_zones(read_trip_lines(spark, data_dir), read_taxi_zones(spark, data_dir))
    return top_zones(counts, k).select("rectangle", "count", "rank")


def hot_zones_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct zone text, valid or not, with its pickup count; zero when none."""
    zones = read_taxi_zones(spark, data_dir)
    counts = hot_zones(read_trip_lines(spark, data_dir), zones)
    texts = zones.select("rectangle").distinct()
    return texts.join(counts, "rectangle", "left").select(
        "rectangle", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def duplicate_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone texts listed on more than one line, with the number of copies and first line."""
    return zone_duplicates(read_taxi_zones(spark, data_dir))


def hot_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text and calendar date of pickup."""
    trips = valid_pickups(read_trip_lines(spark, data_dir))
    points = trips.select("x", "y", F.to_date("pickup_time").alias("pickup_date"))
    counts = count_in_zones(points, read_taxi_zones(spark, data_dir).select("zone_row", "rectangle"), ["pickup_date"])
    return counts.select("rectangle", "pickup_date", "count")


def hot_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text and hour of day (0-23), pooled over all dates."""
    trips = valid_pickups(read_trip_lines(spark, data_dir))
    points = trips.select("x", "y", F.hour("pickup_time").cast("int").alias("hour"))
    counts = count_in_zones(points, read_taxi_zones(spark, data_dir).select("zone_row", "rectangle"), ["hour"])
    return counts.select("rectangle", "hour", "count")


def zone_pickup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (zone line, trip line) pair with the pickup inside the zone; copies give one pair."""
    points = one_row_per_line_id(pickup_points(read_trip_lines(spark, data_dir)).select("line_id", "x", "y"))
    matches = zone_matches(points, read_taxi_zones(spark, data_dir).select("zone_row", "rectangle"))
    return matches.select("zone_row", "line_id")


def zone_membership(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Per point row (`line_id, x, y`, one row per line_id): `zones`, the zone rows containing it.

    A left join keeps points outside every zone; the count per line_id runs on
    the partitioning the deduplication already created, so no second shuffle
    or second scan of the trips is needed.
    """
    matches = range_join(points, zone_boxes(zones.select("zone_row", "rectangle")), how="left")
    return matches.groupBy("line_id").agg(
        F.first("x").alias("x"), F.first("y").alias("y"), F.count("zone_row").alias("zones")
    )


def pickup_zone_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trip line with a valid pickup point and how many zone lines contain it (0 too)."""
    points = one_row_per_line_id(pickup_points(read_trip_lines(spark, data_dir)).select("line_id", "x", "y"))
    return zone_membership(points, read_taxi_zones(spark, data_dir)).select("line_id", "x", "y", "zones")


def pickups_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip lines whose valid pickup point lies in no zone."""
    points = one_row_per_line_id(pickup_points(read_trip_lines(spark, data_dir)).select("line_id", "x", "y"))
    membership = zone_membership(points, read_taxi_zones(spark, data_dir))
    return membership.where(F.col("zones") == 0).select("line_id", "x", "y")
