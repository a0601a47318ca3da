"""Trips between taxi zones: the origin-destination matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import (
    DROPOFF_POINT_FIELD,
    PICKUP_POINT_FIELD,
    add_once,
    point_columns,
    stage_point,
    trip_fields,
)
from hotgrid.operators.dedup import first_delivery
from hotgrid.operators.joins import bucket_rectangles, join_bucketed
from hotgrid.operators.zones import zone_boxes
from hotgrid.sources.tables import read_taxi_zones, read_trip_lines

END_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def with_trip_ends(trips: DataFrame) -> DataFrame:
    """Add the pickup point `from_x, from_y` and the drop-off point `to_x, to_y`, null where malformed."""
    staged = trips.withColumn("_fields", trip_fields("line"))
    for prefix, field in (("_from_", PICKUP_POINT_FIELD), ("_to_", DROPOFF_POINT_FIELD)):
        staged = stage_point(staged, F.translate(F.get("_fields", F.lit(field)), "()", ""), prefix)
    ends = [*point_columns("_from_", "from_x", "from_y"), *point_columns("_to_", "to_x", "to_y")]
    return add_once(staged, trips.columns, ends)


def trip_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """`origin, destination, trips` for every pair of zone texts that a trip connects.

    `trips` carries the columns of END_COLUMNS. The zones are cut into grid
    buckets once and serve both joins; the pairs are counted within each task
    before they are shuffled.
    """
    bucketed = bucket_rectangles(zone_boxes(zones.select("rectangle").distinct()))
    starts = join_bucketed(trips.select(*END_COLUMNS), bucketed, x="from_x", y="from_y")
    starts = starts.select(F.col("rectangle").alias("origin"), "to_x", "to_y")
    ends = join_bucketed(starts, bucketed, x="to_x", y="to_y")
    return ends.groupBy("origin", F.col("rectangle").alias("destination")).agg(F.count(F.lit(1)).alias("trips"))


def zone_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between taxi zones, each delivered file line counted once."""
    trips = first_delivery(with_trip_ends(read_trip_lines(spark, data_dir)), carry=END_COLUMNS)
    return trip_flows(trips.where("from_x IS NOT NULL AND to_x IS NOT NULL"), read_taxi_zones(spark, data_dir))
