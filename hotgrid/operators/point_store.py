"""Typed points stored so that a query reads only the files near it.

`write_points` parses nothing and keeps no text: it takes typed points, orders them
along a Z-order curve and writes them in files of neighbours. A small directory
table lists the box that each file covers. `points_in_boxes` first looks there, then
opens only files whose boxes meet a requested one. Files outside are not even listed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.joins import range_join

ROWS_PER_FILE = 4_000_000  # of three numbers each, near 100 MB
LEAST_FILES = 128  # so that a small window is a small part of small tables, too
CURVE_BITS = 16


def _spread_bits(number: Column) -> Column:
    """The 16 bits of `number`, with a zero before each."""
    masks = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))
    return reduce(lambda n, step: n.bitwiseOR(F.shiftleft(n, step[0])).bitwiseAND(F.lit(step[1])), masks, number.cast("long"))


def curve_place(x: Column, y: Column, low: tuple[float, float], high: tuple[float, float]) -> Column:
    """Place of a point on the Z-order curve through the box from `low` to `high`; points outside count as on its border."""

    def step(value: Column, start: float, end: float) -> Column:
        share = (value - F.lit(start)) / F.lit(end - start if end > start else 1.0)
        return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * F.lit(2**CURVE_BITS - 1)

    return _spread_bits(step(x, low[0], high[0])).bitwiseOR(F.shiftleft(_spread_bits(step(y, low[1], high[1])), 1))


@dataclass(frozen=True)
class PointStore:
    """The folder of a stored point table."""

    path: str

    def points(self, spark: SparkSession, files: list[str] | None = None) -> DataFrame:
        """All stored points, or those in `files`."""
        stored = spark.read.parquet(f"{self.path}/points")
        return stored if files is None else spark.read.schema(stored.schema).parquet(*files)

    def directory(self, spark: SparkSession) -> DataFrame:
        """Per file: `file`, `rows` and the box it covers."""
        return spark.read.parquet(f"{self.path}/directory")


def write_points(points: DataFrame, path: str, key: str, rows_per_file: int = ROWS_PER_FILE) -> PointStore:
    """Store `points` (x, y, the unique `key` and any other columns) in the new folder `path`.

    Points with a null coordinate are left out. The curve covers where nearly all
    points lie, so single points far away do not blur the order of the others. `key`
    spreads a much-repeated location over files.
    """
    spark = points.sparkSession
    located = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    bounds = [F.percentile_approx(c, [0.001, 0.999], 100_000).alias(c) for c in ("x", "y")]
    extent = located.agg(F.count("*").alias("rows"), *bounds).first()
    files = max(LEAST_FILES, -(-extent["rows"] // rows_per_file))
    x, y = (extent[c] or (0.0, 1.0) for c in ("x", "y"))
    placed = located.withColumn("_place", curve_place(F.col("x"), F.col("y"), (x[0], y[0]), (x[1], y[1])))
    ordered = placed.repartitionByRange(files, "_place", key).sortWithinPartitions("_place", key)
    ordered.drop("_place").write.parquet(f"{path}/points")
    store = PointStore(path)
    box = [f(c).alias(f"file_{f.__name__}_{c}") for c in ("x", "y") for f in (F.min, F.max)]
    stored = store.points(spark).select("x", "y", F.col("_metadata.file_path").alias("file"))
    stored.groupBy("file").agg(F.count("*").alias("rows"), *box).coalesce(1).write.parquet(f"{path}/directory")
    return store


def files_near(spark: SparkSession, store: PointStore, boxes: DataFrame) -> list[str]:
    """Files that may hold points in one of `boxes` (min_x, min_y, max_x, max_y)."""
    meets = (
        (F.col("file_min_x") <= F.col("max_x")) & (F.col("file_max_x") >= F.col("min_x"))
        & (F.col("file_min_y") <= F.col("max_y")) & (F.col("file_max_y") >= F.col("min_y"))
    )
    near = store.directory(spark).join(boxes.select("min_x", "min_y", "max_x", "max_y"), meets, "left_semi")
    return [unquote(r["file"]) for r in near.select("file").collect()]


def points_in_boxes(spark: SparkSession, store: PointStore, boxes: DataFrame) -> DataFrame:
    """Every pair of a stored point and a row of `boxes` whose box holds it, borders included."""
    return range_join(store.points(spark, files_near(spark, store, boxes) or None), boxes)
