"""Trip lines to typed pickups.

A trip line is one raw ';'-separated record. The analyses use two fields:
the pickup time (field 1) and the pickup point (field 5, `(x,y)`). These
operators parse both with native expressions and classify each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.parsing import (
    PICKUP_POINT_FIELD,
    PICKUP_TIME_FIELD,
    TRIP_MIN_FIELDS,
    add_once,
    point_columns,
    stage_point,
    strict_timestamp,
    trip_fields,
)


def _parse(trips: DataFrame, line: str, time: bool, point: bool, status: bool) -> DataFrame:
    """Staged parse of trip lines; the final columns are computed once (see `add_once`)."""
    keep = [c for c in trips.columns if c not in ("pickup_time", "x", "y", "status")]
    staged = trips.withColumn("_trip_fields", trip_fields(F.col(line)))
    out: list = []
    if time:
        staged = staged.withColumn("_trip_time", F.get(F.col("_trip_fields"), PICKUP_TIME_FIELD))
        out.append(strict_timestamp(F.col("_trip_time")).alias("pickup_time"))
    if point:
        staged = staged.withColumn("_trip_point", F.translate(F.get(F.col("_trip_fields"), PICKUP_POINT_FIELD), "()", ""))
        staged = stage_point(staged, F.col("_trip_point"), "_trip_")
        out.extend(point_columns("_trip_"))
    if status:
        point_ok = F.col("_trip_xv").isNotNull() & F.col("_trip_yv").isNotNull()
        out.append(
            F.when(F.trim(F.col(line)) == "", F.lit("empty"))
            .when(F.size(F.col("_trip_fields")) < TRIP_MIN_FIELDS, F.lit("short"))
            .when(strict_timestamp(F.col("_trip_time")).isNull(), F.lit("bad_time"))
            .when(~point_ok, F.lit("bad_point"))
            .otherwise(F.lit("ok"))
            .alias("status")
        )
    return add_once(staged, keep, out)


def parse_trip_lines(trips: DataFrame, line: str = "line") -> DataFrame:
    """Add `pickup_time`, `x`, `y` and `status` ('ok', 'empty', 'short', 'bad_time', 'bad_point')."""
    return _parse(trips, line, time=True, point=True, status=True)


def with_pickup_point(trips: DataFrame, line: str = "line") -> DataFrame:
    """Add the pickup point `x, y` (null when field 5 is missing or malformed)."""
    return _parse(trips, line, time=False, point=True, status=False)


def with_pickup(trips: DataFrame, line: str = "line") -> DataFrame:
    """Add the pickup time and point, `pickup_time, x, y`, each null where invalid; rows are kept."""
    return _parse(trips, line, time=True, point=True, status=False)


def with_pickup_time(trips: DataFrame, line: str = "line") -> DataFrame:
    """Add the pickup time as TIMESTAMP_NTZ (null when field 1 is not a real time)."""
    return _parse(trips, line, time=True, point=False, status=False)


def pickup_points(trips: DataFrame, line: str = "line") -> DataFrame:
    """Rows of `trips` whose pickup point is valid, with `x, y` added; the time is not checked."""
    return with_pickup_point(trips, line).where(F.col("x").isNotNull())


def valid_pickups(trips: DataFrame, line: str = "line") -> DataFrame:
    """Rows of `trips` with a valid pickup time and point, with `pickup_time, x, y` added.

    Every row is kept, copies included: counts over this frame count copies again.
    """
    parsed = _parse(trips, line, time=True, point=True, status=False)
    return parsed.where(F.col("pickup_time").isNotNull() & F.col("x").isNotNull())


def one_row_per_line_id(df: DataFrame, line_id: str = "line_id") -> DataFrame:
    """Drop exact copies: rows with equal `line_id` are identical, so keep one of each."""
    return df.dropDuplicates([line_id])
