"""Removing redelivered and replayed trip lines.

A file line is identified by (source_file, line_no). A redelivered file
repeats its lines with new line_ids and a later received_at; a replay repeats
a whole row. The clean table keeps, per file line, the row received first
(ties by the smallest line_id).

The choice is an aggregation with a `min` over a struct ordered by
(received_at, line_id), so each task reduces its rows before the shuffle,
instead of a window that sorts every row. Merging new arrivals into a
stored clean table applies the same rule to the union of both, so merging
the same rows twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.sources.storage import ensure_checkpoint_dir, read_parquet_if_exists
from hotgrid.sources.tables import TRIP_LINES_SCHEMA

FILE_LINE_KEY = ["source_file", "line_no"]
_COLUMNS = ["line_id", "source_file", "line_no", "received_at", "line"]


def first_delivery(trips: DataFrame, carry: tuple[str, ...] = ("line",)) -> DataFrame:
    """One row per (source_file, line_no): the earliest received, ties by smallest line_id.

    Returns `line_id, source_file, line_no, received_at` and the `carry`
    columns of the chosen row. The choice depends only on the arrival time and
    the id, so a job that needs only parsed values can parse first and carry
    those instead of the raw text through the shuffle.
    """
    best = F.min(F.struct("received_at", "line_id", *carry)).alias("_first")
    return trips.groupBy(*FILE_LINE_KEY).agg(best).select(
        F.col("_first.line_id").alias("line_id"),
        "source_file",
        "line_no",
        F.col("_first.received_at").alias("received_at"),
        *[F.col(f"_first.{c}").alias(c) for c in carry],
    )


def merge_trip_lines(spark: SparkSession, new_rows: DataFrame, table_dir: str, buckets: int = 256) -> DataFrame:
    """Merge `new_rows` into the clean table stored at `table_dir`; returns the stored table.

    The table is partitioned by a hash of the delivered file's name, which a
    redelivery repeats. Only the buckets of the files in `new_rows` are read,
    merged and rewritten (dynamic partition overwrite), so a merge costs the
    size of the arrival and not of the whole table. The merged buckets are checkpointed to the shared
    folder before the overwrite, which cuts their lineage from the files
    being replaced. Rerunning a merge leaves the table unchanged.
    """
    ensure_checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int")
    incoming = first_delivery(new_rows.select(*_COLUMNS)).withColumn("bucket", bucket)
    touched = incoming.select("bucket").distinct()
    stored_schema = T.StructType([*TRIP_LINES_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
    stored = read_parquet_if_exists(spark, table_dir, stored_schema)
    affected = stored.join(touched, "bucket", "left_semi")
    merged = first_delivery(affected.select(*_COLUMNS).unionByName(incoming.select(*_COLUMNS))).withColumn("bucket", bucket)
    merged = merged.checkpoint(eager=True)
    (
        merged.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_dir)
    )
    return spark.read.schema(stored_schema).parquet(table_dir).select(*_COLUMNS)
