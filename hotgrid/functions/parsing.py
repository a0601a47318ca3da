"""Column expressions that turn raw text into typed values.

Every function here builds a native Spark expression (no Python UDF), so the
parsing runs inside whole-stage code generation and next to the Parquet scan.
Invalid text never raises: it becomes null, and callers drop or flag the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent. "NaN", "Infinity",
# hex floats and Java type suffixes such as "1.5d" are not numbers here, so
# every engine that reads the same text agrees on what is valid.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The one accepted pickup-time layout, yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Positions (0-based) of the fields the analyses use in a ';'-separated trip line.
TRIP_FIELD_SEPARATOR = ";"
PICKUP_TIME_FIELD = 1
PICKUP_POINT_FIELD = 5
DROPOFF_POINT_FIELD = 6
TRIP_MIN_FIELDS = 6

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(text: Column | str) -> Column:
    """Double value of `text` with spaces trimmed, or null unless it is a finite number."""
    return _number_from_trimmed(F.trim(_col(text)))


def split_parts(text: Column | str, separator: str = ",") -> Column:
    """Array of the parts of `text`; trailing empty parts are kept."""
    return F.split(_col(text), separator, -1)


def point_x(text: Column | str) -> Column:
    """x of an `x,y` point text: first ','-part; null unless both x and y are finite."""
    parts = split_parts(text)
    x = finite_number(F.get(parts, 0))
    y = finite_number(F.get(parts, 1))
    return F.when(y.isNotNull(), x)


def point_y(text: Column | str) -> Column:
    """y of an `x,y` point text: second ','-part; null unless both x and y are finite."""
    parts = split_parts(text)
    x = finite_number(F.get(parts, 0))
    y = finite_number(F.get(parts, 1))
    return F.when(x.isNotNull(), y)


# Characters a plain decimal number can contain. A text made only of these
# that also casts to a double is exactly a NUMBER_PATTERN match: what remains
# outside the pattern (letters for NaN, Infinity, hex or type suffixes, and
# inner spaces) is excluded by the character check, which costs far less than
# running a regular expression on every field.
_NUMBER_CHARACTERS = "0123456789.+-eE"


def _number_from_trimmed(t: Column) -> Column:
    value = t.try_cast("double")
    plain = F.translate(t, _NUMBER_CHARACTERS, "") == F.lit("")
    return F.when(plain & (F.abs(value) < F.lit(_INFINITY)), value)


def add_once(df, keep: list[str], columns: list[Column]):
    """`df.select(*keep, *columns)`, with `columns` computed once per row.

    The new columns come out of a one-element `inline` generator. Filters on
    them then stay above the generator: the optimizer cannot copy the (often
    long) parsing expressions into every filter and projection that reads
    them, which would repeat the regular expressions per use and can push
    generated code past the JVM's method size limit.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def stage_point(df, text: Column, prefix: str):
    """Add `{prefix}xv`, `{prefix}yv`: the first two ','-parts of `text` as finite numbers or null.

    Each step is its own projection, so the text is split and trimmed once.
    """
    staged = df.withColumn(f"{prefix}parts", split_parts(text))
    staged = staged.withColumn(f"{prefix}xs", F.trim(F.get(F.col(f"{prefix}parts"), 0))).withColumn(
        f"{prefix}ys", F.trim(F.get(F.col(f"{prefix}parts"), 1))
    )
    return staged.withColumn(f"{prefix}xv", _number_from_trimmed(F.col(f"{prefix}xs"))).withColumn(
        f"{prefix}yv", _number_from_trimmed(F.col(f"{prefix}ys"))
    )


def point_columns(prefix: str, x: str = "x", y: str = "y") -> list[Column]:
    """The final `x`, `y` of a staged point: both null unless both parts are numbers."""
    xv, yv = F.col(f"{prefix}xv"), F.col(f"{prefix}yv")
    both = xv.isNotNull() & yv.isNotNull()
    return [F.when(both, xv).alias(x), F.when(both, yv).alias(y)]


def with_point(df, text: str | Column, x: str = "x", y: str = "y"):
    """Add typed `x`, `y` columns parsed from the point text `text`.

    Parts after the second are ignored; a null or malformed text gives null
    coordinates, which match no spatial predicate.
    """
    keep = [c for c in df.columns if c not in (x, y)]
    staged = stage_point(df, _col(text), "_pt_")
    return add_once(staged, keep, point_columns("_pt_", x, y))


def rectangle_corners(text: Column | str) -> list[Column]:
    """The four numbers x1, y1, x2, y2 of a rectangle text, each null if not finite."""
    parts = split_parts(text)
    return [finite_number(F.get(parts, i)) for i in range(4)]


def rectangle_box(x1: Column, y1: Column, x2: Column, y2: Column, normalize: bool = False) -> list[Column]:
    """The box (min_x, min_y, max_x, max_y) a rectangle covers, or four nulls.

    By default the text must name its corners as (min, min, max, max) or
    (max, max, min, min); a rectangle with mixed corners covers nothing, and
    one degenerate axis is allowed either way. With `normalize` any two
    opposite corners span the box between them.
    """
    all_valid = x1.isNotNull() & y1.isNotNull() & x2.isNotNull() & y2.isNotNull()
    if normalize:
        return [
            F.when(all_valid, F.least(x1, x2)),
            F.when(all_valid, F.least(y1, y2)),
            F.when(all_valid, F.greatest(x1, x2)),
            F.when(all_valid, F.greatest(y1, y2)),
        ]
    forward = all_valid & (x1 <= x2) & (y1 <= y2)
    backward = all_valid & (x2 <= x1) & (y2 <= y1)
    return [
        F.when(forward, x1).when(backward, x2),
        F.when(forward, y1).when(backward, y2),
        F.when(forward, x2).when(backward, x1),
        F.when(forward, y2).when(backward, y1),
    ]


BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def _stage_rectangle(df, text: str):
    staged = df.withColumn("_rb_parts", split_parts(text))
    for i in range(4):
        staged = staged.withColumn(f"_rb_t{i}", F.trim(F.get(F.col("_rb_parts"), i)))
    for i in range(4):
        staged = staged.withColumn(f"_rb_v{i}", _number_from_trimmed(F.col(f"_rb_t{i}")))
    return staged


def with_rectangle_box(df, text: str, normalize: bool = False, names=BOX_COLUMNS):
    """Add the box columns `min_x, min_y, max_x, max_y` parsed from rectangle text `text`."""
    keep = [c for c in df.columns if c not in names]
    box = rectangle_box(*[F.col(f"_rb_v{i}") for i in range(4)], normalize=normalize)
    return add_once(_stage_rectangle(df, text), keep, [b.alias(n) for b, n in zip(box, names)])


def with_rectangle_parse(df, text: str):
    """Add the four corner numbers `x1, y1, x2, y2` (each null unless finite) and `status`.

    status is 'invalid' unless all four are numbers, 'mixed' when the corners
    are neither (min, min, max, max) nor (max, max, min, min), else 'ok'.
    """
    x1, y1, x2, y2 = (F.col(f"_rb_v{i}") for i in range(4))
    valid = x1.isNotNull() & y1.isNotNull() & x2.isNotNull() & y2.isNotNull()
    mixed = ((x1 < x2) & (y1 > y2)) | ((x1 > x2) & (y1 < y2))
    status = F.when(~valid, F.lit("invalid")).when(mixed, F.lit("mixed")).otherwise(F.lit("ok"))
    cols = [x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"), status.alias("status")]
    return add_once(_stage_rectangle(df, text), list(df.columns), cols)


def rectangle_status(text: Column | str) -> Column:
    """'invalid', 'mixed' or 'ok' for a rectangle text (see `rectangle_box`)."""
    x1, y1, x2, y2 = rectangle_corners(text)
    valid = x1.isNotNull() & y1.isNotNull() & x2.isNotNull() & y2.isNotNull()
    mixed = ((x1 < x2) & (y1 > y2)) | ((x1 > x2) & (y1 < y2))
    return F.when(~valid, F.lit("invalid")).when(mixed, F.lit("mixed")).otherwise(F.lit("ok"))


def point_status(text: Column | str) -> Column:
    """'null', 'invalid' or 'ok' for a point text."""
    c = _col(text)
    return F.when(c.isNull(), F.lit("null")).when(point_x(c).isNull(), F.lit("invalid")).otherwise(F.lit("ok"))


def strict_timestamp(text: Column | str) -> Column:
    """TIMESTAMP_NTZ of a `yyyy-MM-dd HH:mm:ss` text, or null.

    Impossible dates (30 February, month 13, hour 24, year 0000), other
    layouts, padding, empty text and null all give null. Parsing to a
    zone-less timestamp keeps the result independent of the session time zone.
    """
    c = _col(text)
    ts = c.try_cast("timestamp_ntz")
    return F.when(c.rlike(TIMESTAMP_PATTERN) & (F.year(ts) >= 1), ts)


def trip_fields(line: Column | str) -> Column:
    return F.split(_col(line), TRIP_FIELD_SEPARATOR, -1)


def pickup_time_text(line: Column | str) -> Column:
    return F.get(trip_fields(line), PICKUP_TIME_FIELD)


def pickup_point_text(line: Column | str) -> Column:
    """Field 5 of a trip line, exactly as written (brackets kept); null if the line is short."""
    return F.get(trip_fields(line), PICKUP_POINT_FIELD)


def pickup_point_inner(line: Column | str) -> Column:
    """Field 5 of a trip line with every '(' and ')' removed."""
    return F.translate(pickup_point_text(line), "()", "")


def trip_line_status(line: Column | str, pickup_time: Column, pickup_x: Column) -> Column:
    """Why a trip line is unusable, in order of precedence, or 'ok'.

    'empty' (empty or only spaces), 'short' (fewer than six fields),
    'bad_time', 'bad_point', else 'ok'. A header line fails on its time.
    """
    c = _col(line)
    return (
        F.when(F.trim(c) == "", F.lit("empty"))
        .when(F.size(trip_fields(c)) < TRIP_MIN_FIELDS, F.lit("short"))
        .when(pickup_time.isNull(), F.lit("bad_time"))
        .when(pickup_x.isNull(), F.lit("bad_point"))
        .otherwise(F.lit("ok"))
    )
