"""Shared pieces of the brute-force SQL (DuckDB dialect).

The brute-force queries state each job's result with plain nested-loop SQL over
the same tables (registered as views under their table names), sharing no
bucketing logic with the Spark code. They parse text with the same rules:
a number is a plain decimal with optional sign and exponent, and a pickup
time must read exactly yyyy-MM-dd HH:mm:ss.
"""

from __future__ import annotations

# The same number and timestamp rules as the Spark parsers, without anchors
# because regexp_full_match anchors itself.
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def number(expr: str) -> str:
    """SQL: the finite double in `expr` (spaces trimmed) or NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def parsed_trips_cte() -> str:
    """CTE `parsed_trips`: every trip_lines row with pickup_time, x, y and status."""
    return f"""
trip_fields AS (
  SELECT line_id, source_file, line_no, received_at, line, string_split(line, ';') AS f FROM trip_lines
),
trip_parts AS (
  SELECT *,
    CASE WHEN len(f) >= 6 THEN string_split(replace(replace(f[6], '(', ''), ')', ''), ',') END AS p,
    CASE WHEN len(f) >= 2 THEN f[2] END AS t
  FROM trip_fields
),
trip_numbers AS (
  SELECT *,
    CASE WHEN len(p) >= 2 THEN {number('p[1]')} END AS x0,
    CASE WHEN len(p) >= 2 THEN {number('p[2]')} END AS y0,
    CASE WHEN regexp_full_match(t, '{TIMESTAMP_RE}') THEN TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') END AS ts0
  FROM trip_parts
),
parsed_trips AS (
  SELECT line_id, source_file, line_no, received_at, line,
    CAST(CASE WHEN year(ts0) >= 1 THEN ts0 END AS TIMESTAMP) AS pickup_time,
    CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
    CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y,
    CASE WHEN trim(line) = '' THEN 'empty'
         WHEN len(f) < 6 THEN 'short'
         WHEN ts0 IS NULL OR year(ts0) < 1 THEN 'bad_time'
         WHEN x0 IS NULL OR y0 IS NULL THEN 'bad_point'
         ELSE 'ok' END AS status
  FROM trip_numbers
)"""


def boxes_cte(name: str, table: str, columns: str, text: str = "rectangle", normalize: bool = False) -> str:
    """CTE `name`: rows of `table` (keeping `columns`) with min_x, min_y, max_x, max_y or NULLs."""
    a, b, c, d = (number(f"r[{i}]") for i in range(1, 5))
    if normalize:
        box = """
    CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL THEN least(a, c) END AS min_x,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL THEN least(b, d) END AS min_y,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL THEN greatest(a, c) END AS max_x,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL THEN greatest(b, d) END AS max_y"""
    else:
        box = """
    CASE WHEN a <= c AND b <= d THEN a WHEN c <= a AND d <= b THEN c END AS min_x,
    CASE WHEN a <= c AND b <= d THEN b WHEN c <= a AND d <= b THEN d END AS min_y,
    CASE WHEN a <= c AND b <= d THEN c WHEN c <= a AND d <= b THEN a END AS max_x,
    CASE WHEN a <= c AND b <= d THEN d WHEN c <= a AND d <= b THEN b END AS max_y"""
    return f"""
{name}_parts AS (SELECT {columns}, string_split({text}, ',') AS r FROM {table}),
{name}_numbers AS (SELECT {columns}, {a} AS a, {b} AS b, {c} AS c, {d} AS d FROM {name}_parts),
{name} AS (SELECT {columns}, a, b, c, d,{box}
  FROM {name}_numbers)"""


def points_cte(name: str, table: str, columns: str, text: str = "point") -> str:
    """CTE `name`: rows of `table` (keeping `columns`) with x, y, NULL unless both are finite."""
    return f"""
{name}_parts AS (SELECT {columns}, string_split({text}, ',') AS p FROM {table}),
{name}_numbers AS (
  SELECT {columns},
    CASE WHEN len(p) >= 2 THEN {number('p[1]')} END AS x0,
    CASE WHEN len(p) >= 2 THEN {number('p[2]')} END AS y0
  FROM {name}_parts),
{name} AS (
  SELECT {columns},
    CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
    CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y
  FROM {name}_numbers)"""


def inside(box: str, point: str) -> str:
    """SQL condition: the point alias lies in the box alias, borders included."""
    return (
        f"{point}.x >= {box}.min_x AND {point}.x <= {box}.max_x AND "
        f"{point}.y >= {box}.min_y AND {point}.y <= {box}.max_y"
    )


def distance(a: str, b: str) -> str:
    return f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"


def cells_cte(z_expr: str = "dayofmonth(pickup_time)") -> str:
    """CTE `trip_cells`: each valid pickup row's cell (copies kept), not yet clipped to the grid."""
    return f"""
trip_cells AS (
  SELECT line_id, pickup_time,
    CAST(floor(x / CAST(0.01 AS DOUBLE)) AS INTEGER) AS x,
    CAST(floor(y / CAST(0.01 AS DOUBLE)) AS INTEGER) AS y,
    CAST({z_expr} AS INTEGER) AS z
  FROM parsed_trips WHERE pickup_time IS NOT NULL AND x IS NOT NULL
)"""
