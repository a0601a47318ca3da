"""Spatial joins as grid equi-joins.

Spark plans a join whose only condition is a containment or distance test as
a nested loop over every pair of rows. Both joins here instead give each row
integer grid keys, join on key equality (a hash or sort-merge join that
partitions across the cluster), and apply the exact test to the candidates.
No pair is produced twice and none is lost, so no `distinct` is needed.

Broadcasting is decided by measuring the small side, bounded by
`broadcast_bytes`; above the bound both sides are shuffled on the keys and
adaptive execution splits skewed keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.parsing import BOX_COLUMNS
from hotgrid.operators.reach import BUCKET, within_reach

# Largest size a join side may have to be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 256 << 20

# Relative and absolute slack added to the distance when choosing candidate
# buckets, so that rounding in the exact test can never reach a bucket the
# candidate search skipped.
_PAD_RELATIVE = 1e-9
_PAD_ABSOLUTE = 1e-9

# Rows that a task holds at once where pairs are not listed.
ROWS_TOGETHER = 200_000


def broadcast_allowed(df: DataFrame) -> bool:
    """False when the session disabled broadcast joins."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    return str(threshold).strip() not in ("-1", "-1b")


def row_bytes(df: DataFrame) -> Column:
    """Bytes that a row of `df` takes in a join's hash table: its key and pointers, eight a column, and its texts."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(64 + 8 * len(df.columns)))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of `df`.

    The aggregate of a whole table has exactly one row, a proven size bound,
    so it is broadcast and joined on a constant key (a hash join, no shuffle).
    """
    key = "_one_row_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def _power_of_two_at_least(value: float) -> float:
    return 2.0 ** math.ceil(math.log2(value))


def choose_cell_size(rects: DataFrame, box=BOX_COLUMNS) -> float:
    """A bucket side near the median rectangle side, rounded up to a power of two.

    One aggregate job over the rectangle side; zero-size rectangles are left
    out of the median. Returns 1.0 when no rectangle has a positive side.
    """
    min_x, min_y, max_x, max_y = (F.col(c) for c in box)
    side = F.greatest(max_x - min_x, max_y - min_y)
    row = rects.where(side > 0).agg(F.percentile_approx(side, 0.5, 1000).alias("m")).first()
    median = row["m"] if row is not None else None
    if median is None or not math.isfinite(median) or median <= 0:
        return 1.0
    return _power_of_two_at_least(median)


def _check_disjoint(left: DataFrame, right: DataFrame) -> None:
    common = set(left.columns) & set(right.columns)
    if common:
        raise ValueError(f"join sides share column names {sorted(common)}; rename them first")


@dataclass(frozen=True)
class BucketedRectangles:
    """Rectangles cut into grid buckets, ready to be joined with points.

    `exploded` has one row per (rectangle, bucket) with the bucket key in
    `_rj_level, _rj_bx, _rj_by`; `broadcast` says whether its checked row
    count allows shipping it to every task.
    """

    valid: DataFrame
    exploded: DataFrame
    levels: tuple[int, ...]
    cell_size: float
    box: tuple[str, str, str, str]
    broadcast: bool


def bucket_rectangles(
    rects: DataFrame,
    *,
    box: tuple[str, str, str, str] = BOX_COLUMNS,
    cell_size: float | None = None,
    max_cells_per_axis: int = 16,
    level_step: int = 3,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> BucketedRectangles:
    """Cut rectangles into buckets of side `cell_size` (by default near the median side).

    A rectangle too large for `max_cells_per_axis` buckets per axis is cut at
    a coarser level whose side is the base side times a power of
    `2 ** level_step`, so one huge rectangle never explodes into millions of
    rows. Runs two small jobs over the rectangles: the median side (unless
    given) and, per level, the number of bucket rows.
    """
    min_x, min_y, max_x, max_y = (F.col(c) for c in box)
    valid = rects.where(min_x.isNotNull() & min_y.isNotNull() & max_x.isNotNull() & max_y.isNotNull())
    g = cell_size if cell_size is not None else choose_cell_size(valid, box)
    span = g * max(max_cells_per_axis - 2, 1)
    side = F.least(F.greatest(max_x - min_x, max_y - min_y), F.lit(1e308))  # no infinite sides
    coarsest = int(1020 - math.log2(g)) // level_step * level_step  # beyond it, a bucket side is no finite number
    level = (
        F.when(side <= F.lit(span), F.lit(0))
        .otherwise(F.least(F.ceil(F.log2(side / F.lit(span)) / F.lit(level_step)) * F.lit(level_step), F.lit(coarsest)))
        .cast("int")
    )
    leveled = valid.withColumn("_rj_level", level)
    cells = (
        (F.floor(max_x / F.col("_rj_div")) - F.floor(min_x / F.col("_rj_div")) + 1)
        * (F.floor(max_y / F.col("_rj_div")) - F.floor(min_y / F.col("_rj_div")) + 1)
    )
    per_level = (
        leveled.withColumn("_rj_div", F.lit(g) * F.pow(F.lit(2.0), F.col("_rj_level")))
        .groupBy("_rj_level").agg(F.sum(cells * row_bytes(leveled)).alias("bytes"))
        .collect()
    )
    levels = tuple(sorted(r["_rj_level"] for r in per_level))
    exploded_bytes = sum(r["bytes"] for r in per_level)
    divisor: Column = F.lit(g * 2.0 ** (levels[-1] if levels else 0))
    for lv in reversed(levels[:-1]):
        divisor = F.when(F.col("_rj_level") == lv, F.lit(g * 2.0 ** lv)).otherwise(divisor)
    exploded = (
        leveled.withColumn("_rj_div", divisor)
        .withColumn("_rj_bx", F.explode(F.sequence(F.floor(min_x / F.col("_rj_div")), F.floor(max_x / F.col("_rj_div")))))
        .withColumn("_rj_by", F.explode(F.sequence(F.floor(min_y / F.col("_rj_div")), F.floor(max_y / F.col("_rj_div")))))
        .drop("_rj_div")
    )
    small = 0 < broadcast_bytes and exploded_bytes <= broadcast_bytes and broadcast_allowed(exploded)
    return BucketedRectangles(valid, exploded, levels, g, tuple(box), small)


def join_bucketed(points: DataFrame, bucketed: BucketedRectangles, *, x: str = "x", y: str = "y",
                  how: str = "inner") -> DataFrame:
    """Join points (`x, y`) with bucketed rectangles; see `range_join`."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    _check_disjoint(points, bucketed.valid)
    valid_points = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if not bucketed.levels:
        return valid_points.join(bucketed.valid, F.lit(False), how)
    g, levels = bucketed.cell_size, bucketed.levels
    min_x, min_y, max_x, max_y = (F.col(c) for c in bucketed.box)
    px, py = F.col(x), F.col(y)
    if len(levels) == 1:
        gl = g * 2.0 ** levels[0]
        keyed = valid_points.select(
            "*",
            F.lit(levels[0]).alias("_rj_plevel"),
            F.floor(px / F.lit(gl)).alias("_rj_pbx"),
            F.floor(py / F.lit(gl)).alias("_rj_pby"),
        )
    else:
        keys = F.array(
            *[
                F.struct(
                    F.lit(lv).alias("l"),
                    F.floor(px / F.lit(g * 2.0**lv)).alias("bx"),
                    F.floor(py / F.lit(g * 2.0**lv)).alias("by"),
                )
                for lv in levels
            ]
        )
        keyed = valid_points.select("*", F.explode(keys).alias("_rj_key")).select(
            *valid_points.columns,
            F.col("_rj_key.l").alias("_rj_plevel"),
            F.col("_rj_key.bx").alias("_rj_pbx"),
            F.col("_rj_key.by").alias("_rj_pby"),
        )
    build = F.broadcast(bucketed.exploded) if bucketed.broadcast else bucketed.exploded
    condition = (
        (F.col("_rj_plevel") == F.col("_rj_level"))
        & (F.col("_rj_pbx") == F.col("_rj_bx"))
        & (F.col("_rj_pby") == F.col("_rj_by"))
        & (px >= min_x)
        & (px <= max_x)
        & (py >= min_y)
        & (py <= max_y)
    )
    joined = keyed.join(build, condition, how)
    return joined.drop("_rj_plevel", "_rj_pbx", "_rj_pby", "_rj_level", "_rj_bx", "_rj_by")


def range_join(
    points: DataFrame,
    rects: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    box: tuple[str, str, str, str] = BOX_COLUMNS,
    cell_size: float | None = None,
    max_cells_per_axis: int = 16,
    level_step: int = 3,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Every (point row, rectangle row) pair with the point inside the box, borders included.

    `rects` carries a box as `min_x, min_y, max_x, max_y` (null boxes match
    nothing); `points` carries `x, y` (null points match nothing). The result
    has the columns of both sides, which must not share names.

    Rectangles are cut into grid buckets (`bucket_rectangles`); each point
    gets one bucket key per level in use, so a pair meets on exactly one key.

    With `how="left"` every valid point is kept: unmatched, it appears with
    null rectangle columns, once per level in use. Counting a non-null
    rectangle column per point then gives the number of containing rectangles,
    zero included, without joining the points a second time.
    """
    bucketed = bucket_rectangles(
        rects, box=box, cell_size=cell_size, max_cells_per_axis=max_cells_per_axis,
        level_step=level_step, broadcast_bytes=broadcast_bytes,
    )
    return join_bucketed(points, bucketed, x=x, y=y, how=how)


def valid_distance(d) -> bool:
    """A distance matches anything only if it is a finite number above zero."""
    try:
        value = float(d)
    except (TypeError, ValueError):
        return False
    return math.isfinite(value) and value > 0


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """sqrt(dx^2 + dy^2), evaluated in this exact order."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def _reach(left: DataFrame, right: DataFrame, d: float, keep: str, rows_together: int) -> DataFrame:
    """Per `x, y, weight` of `left`, the totals or nearest rows of `right`; both sides also carry their bucket `bx, by`.

    Buckets are dealt to groups of about `rows_together` rows. A fuller bucket is cut
    into parts on both sides, and each part of one side meets each of the other.
    """
    spark = left.sparkSession
    rows = left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False)))
    sides = [F.count_if(c).alias(n) for c, n in ((F.col("is_left"), "left_rows"), (~F.col("is_left"), "right_rows"))]
    parts = [F.ceil(F.col(c) / rows_together).alias(n) for c, n in (("left_rows", "left_parts"), ("right_rows", "right_parts"))]
    full = F.when(F.greatest("left_rows", "right_rows") > rows_together, F.struct("bx", "by", *parts))
    sizes = rows.groupBy("bx", "by").agg(*sides).agg(F.sum(F.col("left_rows") + F.col("right_rows")), F.collect_list(full)).first()
    cut = F.broadcast(spark.createDataFrame(sizes[1], "bx long, by long, left_parts long, right_parts long"))
    groups = max(-(-(sizes[0] or 0) // rows_together), min(spark.sparkContext.defaultParallelism, 64))
    own = F.pmod(F.xxhash64("x", "y"), F.coalesce(F.when(F.col("is_left"), F.col("left_parts")).otherwise(F.col("right_parts")), F.lit(1)))
    others = F.coalesce(F.when(F.col("is_left"), F.col("right_parts")).otherwise(F.col("left_parts")), F.lit(1))
    dealt = (
        rows.join(cut, ["bx", "by"], "left")
        .select("bx", "by", "x", "y", "weight", "is_left", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
        .withColumn("left_part", F.when(F.col("is_left"), F.col("own")).otherwise(F.col("other")))
        .withColumn("right_part", F.when(F.col("is_left"), F.col("other")).otherwise(F.col("own")))
        .drop("own", "other")
        .withColumn("group", F.pmod(F.xxhash64(*BUCKET), F.lit(groups)))
        .repartition(groups, "group")
    )
    found = "distance double, near_x double, near_y double" if keep == "nearest" else "total long"

    def reached(group: pd.DataFrame) -> pd.DataFrame:
        return within_reach(group, d, keep == "nearest")

    return dealt.groupBy("group").applyInPandas(reached, f"x double, y double, weight long, {found}")


def distance_join(
    left: DataFrame,
    right: DataFrame,
    d: float,
    *,
    left_xy: tuple[str, str] = ("left_x", "left_y"),
    right_xy: tuple[str, str] = ("right_x", "right_y"),
    distance: str = "distance",
    cell_size: float | None = None,
    keep: str = "pairs",
    rows_together: int = ROWS_TOGETHER,
) -> DataFrame:
    """Every (left row, right row) pair within planar distance `d`, inclusive, with the distance.

    A distance that is not a finite number above zero matches nothing. Right
    rows get one bucket key; each left row is copied to the buckets its
    padded d-box overlaps, four at most. Adaptive execution broadcasts a side
    whose actual size allows it.

    Pairs grow with the square of local density. Where they need not be listed, both
    sides hold distinct locations and one count column, and each left row within
    reach of any right row comes once:

    * `keep="totals"`: with the sum of the right count over all right rows within `d`.
    * `keep="nearest"`: with the nearest right location, the first by x, then y among
      equals, and its distance; the right count is left out.
    """
    if keep not in ("pairs", "totals", "nearest"):
        raise ValueError("keep must be 'pairs', 'totals' or 'nearest'")
    _check_disjoint(left, right)
    lx, ly = (F.col(c) for c in left_xy)
    rx, ry = (F.col(c) for c in right_xy)
    left_valid = left.where(lx.isNotNull() & ly.isNotNull())
    right_valid = right.where(rx.isNotNull() & ry.isNotNull())
    ok = valid_distance(d)
    dd = float(d) if ok else 1.0
    pad = dd * (1.0 + _PAD_RELATIVE) + _PAD_ABSOLUTE
    g = max(float(cell_size) if cell_size else 0.0, 2.0 * pad)  # at most four buckets per left row

    gl = F.lit(g)
    probe = (
        left_valid.withColumn("_dj_bx", F.explode(F.sequence(F.floor((lx - F.lit(pad)) / gl), F.floor((lx + F.lit(pad)) / gl))))
        .withColumn("_dj_by", F.explode(F.sequence(F.floor((ly - F.lit(pad)) / gl), F.floor((ly + F.lit(pad)) / gl))))
    )
    keyed = right_valid.select("*", F.floor(rx / gl).alias("_dj_rbx"), F.floor(ry / gl).alias("_dj_rby"))
    dist = planar_distance(lx, ly, rx, ry)
    if not ok:
        none = left_valid.join(right_valid, F.lit(False), "inner")
        return none if keep == "totals" else none.withColumn(distance, dist)
    if keep != "pairs":
        (left_count,), (right_count,) = ([c for c in side.columns if c not in xy] for side, xy in ((left, left_xy), (right, right_xy)))
        reached = _reach(
            probe.select(F.col("_dj_bx").alias("bx"), F.col("_dj_by").alias("by"), lx.alias("x"), ly.alias("y"), F.col(left_count).alias("weight")),
            keyed.select(F.col("_dj_rbx").alias("bx"), F.col("_dj_rby").alias("by"), rx.alias("x"), ry.alias("y"), F.col(right_count).alias("weight")),
            dd, keep, rows_together,
        )
        per_left = reached.groupBy(F.col("x").alias(left_xy[0]), F.col("y").alias(left_xy[1]), F.col("weight").alias(left_count))
        if keep == "totals":
            return per_left.agg(F.sum("total").alias(right_count))
        first = per_left.agg(F.min(F.struct("distance", "near_x", "near_y")).alias("_first"))
        names = {"near_x": right_xy[0], "near_y": right_xy[1], "distance": distance}
        return first.select(*left_xy, left_count, *[F.col(f"_first.{c}").alias(n) for c, n in names.items()])
    joined = probe.join(
        keyed,
        (F.col("_dj_bx") == F.col("_dj_rbx")) & (F.col("_dj_by") == F.col("_dj_rby")),
        "inner",
    )
    return (
        joined.withColumn(distance, dist)
        .where(F.col(distance) <= F.lit(dd))
        .drop("_dj_bx", "_dj_by", "_dj_rbx", "_dj_rby")
    )
