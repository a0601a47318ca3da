"""Ingest and data-quality jobs: raw text to typed tables, with bad rows kept aside.

Each ingest job classifies every row and writes all of them in one pass,
partitioned by `status`: the `status=ok` partition is the typed table and the
other partitions are the quarantine, so good and bad rows never need two
scans of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import point_columns, rectangle_box, stage_point, with_rectangle_parse, add_once
from hotgrid.operators.joins import attach_one_row
from hotgrid.operators.dedup import first_delivery, merge_trip_lines
from hotgrid.operators.trips import one_row_per_line_id, parse_trip_lines
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_landmarks, read_postal_areas, read_trip_lines

# Lines received more than this long after their pickup count as late.
LATE_AFTER = "INTERVAL 48 HOURS"


def write_by_status(classified: DataFrame, out_dir: str) -> DataFrame:
    """Write every row under `out_dir/status=<status>/` in one pass; returns the written table."""
    classified.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return classified.sparkSession.read.schema(classified.schema).parquet(out_dir)


def classify_trip_lines(trips: DataFrame) -> DataFrame:
    """One row per distinct line_id with its parsed pickup and status.

    The raw line is kept only where the quarantine needs it (status not
    'ok'), so the deduplication shuffle does not carry the text of every
    good line.
    """
    parsed = parse_trip_lines(trips).withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
    return one_row_per_line_id(parsed).select(
        "line_id", "source_file", "line_no", "received_at", "pickup_time", "x", "y", "status", "line"
    )


def trip_line_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify each distinct trip line, write typed pickups and quarantined lines, return the classification."""
    written = write_by_status(classify_trip_lines(read_trip_lines(spark, data_dir)), out_dir or fresh_dir(spark, "trip_line_ingest"))
    return written.select("line_id", "source_file", "line_no", "received_at", "pickup_time", "x", "y", "status")


def classify_points(points: DataFrame) -> DataFrame:
    """Each point row with `x, y` and status 'null', 'invalid' or 'ok'."""
    staged = stage_point(points, F.col("point"), "_lp_")
    x, y = point_columns("_lp_")
    status = (
        F.when(F.col("point").isNull(), F.lit("null"))
        .when(F.col("_lp_xv").isNull() | F.col("_lp_yv").isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return add_once(staged, list(points.columns), [x, y, status.alias("status")])


def landmark_point_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed landmarks with a status; ok rows and quarantined rows written in one pass."""
    classified = classify_points(read_landmarks(spark, data_dir)).select(
        "point_id", "point", "category", "x", "y", "status"
    )
    written = write_by_status(classified, out_dir or fresh_dir(spark, "landmark_point_parse"))
    return written.select("point_id", "point", "category", "x", "y", "status")


def classify_rectangles(rects: DataFrame) -> DataFrame:
    """Each rectangle row with status 'invalid', 'mixed' or 'ok', and its box when ok."""
    parsed = with_rectangle_parse(rects, "rectangle")
    box = rectangle_box(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), normalize=True)
    ok = F.col("status") == "ok"
    names = ("min_x", "min_y", "max_x", "max_y")
    return parsed.select(*rects.columns, *[F.when(ok, b).alias(n) for b, n in zip(box, names)], "status")


def postal_area_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed postal-area boxes with a status; ok rows and quarantined rows written in one pass."""
    classified = classify_rectangles(read_postal_areas(spark, data_dir))
    written = write_by_status(classified, out_dir or fresh_dir(spark, "postal_area_parse"))
    return written.select("area_id", "rectangle", "min_x", "min_y", "max_x", "max_y", "status")


def file_quality(trips: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct ids and lines, distinct ids per status, and late ok lines.

    Three aggregations, each over fewer rows than the one before: per line_id
    (copies collapse), per file line, per file. Each reduces its rows in the
    task before the shuffle, so neither a group of copies nor a file holding
    a large share of all rows lands whole in one task.
    """
    parsed = parse_trip_lines(trips).select(
        "source_file", "line_no", "line_id", "status",
        ((F.col("status") == "ok") & (F.col("received_at") > F.col("pickup_time") + F.expr(LATE_AFTER))).alias("late"),
    )
    per_id = parsed.groupBy("source_file", "line_no", "line_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("status").alias("status"), F.max("late").alias("late")
    )

    def n(status: str):
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("long")

    per_line = per_id.groupBy("source_file", "line_no").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        *[n(s).alias(s) for s in ("ok", "empty", "short", "bad_time", "bad_point")],
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum("ids").cast("long").alias("distinct_ids"),
        F.count(F.lit(1)).alias("distinct_lines"),
        *[F.sum(s).cast("long").alias(s) for s in ("ok", "empty", "short", "bad_time", "bad_point", "late")],
    )


def trip_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered trip file, line counts by validity, redeliveries and lateness."""
    return file_quality(read_trip_lines(spark, data_dir))


def trip_line_dedup(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the deduplicated trip-line table, then merge later arrivals into it.

    Rows received before the median arrival time form the first load; the
    later rows are merged in. Returns the stored table.
    """
    trips = read_trip_lines(spark, data_dir)
    table = table_dir or fresh_dir(spark, "trip_line_dedup")
    cutoff = trips.agg(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), 0.5).alias("c"))
    split = attach_one_row(trips, cutoff).withColumn(
        "_late_arrival", F.unix_micros(F.col("received_at").cast("timestamp")) > F.col("c")
    ).drop("c")
    merge_trip_lines(spark, split.where(~F.col("_late_arrival")).drop("_late_arrival"), table)
    later = split.where(F.col("_late_arrival")).drop("_late_arrival")
    return merge_trip_lines(spark, later, table)


def trip_lines_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated trip lines computed in one aggregation, without a stored table."""
    return first_delivery(read_trip_lines(spark, data_dir))
