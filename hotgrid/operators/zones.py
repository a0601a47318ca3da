"""Hot zones: pickups counted per zone rectangle.

A zone keeps its rectangle text as its identity: zones are grouped and
sorted by that text, never by numbers rebuilt from it. A text listed on two
lines of the zone file is two zone rows, so each pickup inside it counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.parsing import with_rectangle_box
from hotgrid.operators.joins import bucket_rectangles, join_bucketed, range_join


def zone_boxes(zones: DataFrame, text: str = "rectangle", normalize: bool = False) -> DataFrame:
    """Zones with their box columns; invalid and mixed-corner texts get null boxes."""
    return with_rectangle_box(zones, text, normalize=normalize)


def zone_matches(points: DataFrame, zones: DataFrame, **join_options) -> DataFrame:
    """Every (point row, zone row) pair with the point in the zone, borders included.

    `points` carries `x, y`; `zones` carries the rectangle text in `rectangle`.
    """
    return range_join(points, zone_boxes(zones), **join_options)


def count_in_rectangles(points: DataFrame, rects: DataFrame, keys: list[str], by: list[str] | None = None,
                        count: str = "count", **bucket_options) -> DataFrame:
    """Point rows (`x, y, [by...]`) inside each rectangle (carrying a box), per `keys` and `by` columns.

    With a rectangle table small enough to broadcast, points stream through a
    broadcast hash join and are counted map-side: no shuffle of points at
    all. Otherwise identical locations are first counted per task and then
    merged, so a location holding a large share of all rows (a taxi stand)
    becomes one weighted row before the shuffle join on bucket keys.
    """
    by = by or []
    bucketed = bucket_rectangles(rects, **bucket_options)
    if bucketed.broadcast:
        matched = join_bucketed(points.select("x", "y", *by), bucketed)
        return matched.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias(count))
    located = points.groupBy("x", "y", *by).agg(F.count(F.lit(1)).alias("_weight"))
    matched = join_bucketed(located, bucketed)
    return matched.groupBy(*keys, *by).agg(F.sum("_weight").cast("long").alias(count))


def count_in_zones(points: DataFrame, zones: DataFrame, by: list[str] | None = None, **bucket_options) -> DataFrame:
    """Pickups (rows of `points`: `x, y, [by...]`) per zone text and `by` columns: `rectangle, [by...], count`.

    See `count_in_rectangles`; zones are keyed by their rectangle text.
    """
    return count_in_rectangles(points, zone_boxes(zones), ["rectangle"], by, **bucket_options)


def zone_counts(matches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pairs per rectangle text (and `by` columns): `rectangle, [by...], count`."""
    return matches.groupBy("rectangle", *(by or [])).agg(F.count(F.lit(1)).alias("count"))


def zones_by_rectangle(counts: DataFrame) -> DataFrame:
    """Zone counts in rectangle-text order, compared as plain strings."""
    return counts.orderBy("rectangle")


def rank_zones(counts: DataFrame) -> DataFrame:
    """Add `rank`: 1 for the highest count, ties by rectangle text ascending.

    A global rank needs one ordered pass, so it runs in a single task: the
    input has one row per distinct zone text of the zone file, a dimension
    table that does not grow with the trips. Use `top_zones` for a top-k
    over larger inputs.
    """
    order = Window.orderBy(F.desc("count"), F.asc("rectangle"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def top_zones(counts: DataFrame, k: int = 10) -> DataFrame:
    """The `k` zones with the most pickups, with `rank` 1..k (a top-k, no global sort)."""
    top = counts.orderBy(F.desc("count"), F.asc("rectangle")).limit(k)
    return rank_zones(top)


def duplicate_zone_lines(zones: DataFrame) -> DataFrame:
    """Rectangle texts on more than one zone row: `rectangle, copies, first_row`."""
    grouped = zones.groupBy("rectangle").agg(
        F.count(F.lit(1)).alias("copies"), F.min("zone_row").alias("first_row")
    )
    return grouped.where(F.col("copies") > 1)
