"""Strict mode: malformed coordinates stop an analysis instead of being dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import pickup_point_inner
from hotgrid.sources.tables import read_table

STRICT_NUMBER = r"^[+-]?(NaN|Infinity|([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"

# Per table: its id, the column with the text and how many numbers the text must hold.
CHECKED_INPUTS = {
    "landmarks": ("point_id", "point", 2),
    "postal_areas": ("area_id", "rectangle", 4),
    "taxi_zones": ("zone_row", "rectangle", 4),
    "trip_lines": ("line_id", "line", 2),
}


def _coordinates(name: str) -> Column:
    column = CHECKED_INPUTS[name][1]
    return pickup_point_inner(column) if name == "trip_lines" else F.col(column)


def is_malformed(text: Column, numbers: int) -> Column:
    """True if a non-empty `text` has fewer than `numbers` ','-parts, or any part that is no number."""
    parts = F.split(F.rtrim(text, F.lit(",")), ",", -1)
    bad = (F.size(parts) < numbers) | F.exists(parts, lambda part: ~F.trim(part).rlike(STRICT_NUMBER))
    return F.coalesce((text != "") & bad, F.lit(False))


def read_strict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name`; reading it fails with an error that quotes the first malformed text met."""
    text = _coordinates(name)
    fail = F.raise_error(F.concat(F.lit(f"malformed coordinates in {name}: "), text)).cast("boolean")
    return read_table(spark, data_dir, name).where(F.when(is_malformed(text, CHECKED_INPUTS[name][2]), fail).otherwise(True))


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: its rows, how many are malformed, the first of them, and whether strict mode would fail."""
    reports = []
    for name, (key, _, numbers) in CHECKED_INPUTS.items():
        rows = read_table(spark, data_dir, name).select(key, is_malformed(_coordinates(name), numbers).alias("bad"))
        reports.append(
            rows.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if("bad").alias("malformed"),
                F.min(F.when(F.col("bad"), F.col(key))).alias("first_id"),
            ).select(F.lit(name).alias("input"), "*", F.when(F.col("malformed") > 0, "failed").otherwise("ok").alias("status"))
        )
    return reduce(DataFrame.unionByName, reports)
