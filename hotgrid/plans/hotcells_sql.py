"""Brute-force SQL (DuckDB) for the hot-cell jobs in `hotcells.py`.

Neighbourhoods are found by a self-join on |dx|, |dy|, |dz| <= 1, and the
full grid is enumerated explicitly.
"""

from hotgrid.plans.sql_fragments import cells_cte, parsed_trips_cte

_GRID = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN {z0} AND {z1}"
_N = 102951
_N_DOY = 1215486


def _prefix(z_expr: str = "dayofmonth(pickup_time)", source: str = "") -> str:
    return f"WITH {parsed_trips_cte()},{cells_cte(z_expr)}"


PICKUP_CELLS_SQL = _prefix() + "\nSELECT DISTINCT line_id, x, y, z FROM trip_cells"

PICKUP_CELLS_DAY_OF_YEAR_SQL = _prefix("dayofyear(pickup_time)") + "\nSELECT DISTINCT line_id, x, y, z FROM trip_cells"

CLIPPED_PICKUP_CELLS_SQL = _prefix() + "\nSELECT DISTINCT line_id, x, y, z FROM trip_cells WHERE " + _GRID.format(z0=1, z1=31)

_COUNTS = """,
counts AS (
  SELECT x, y, z, count(*) AS points_in_cell FROM trip_cells WHERE {grid} GROUP BY x, y, z
)"""

PICKUP_CELL_COUNTS_SQL = _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + "\nSELECT * FROM counts"

CELL_COUNT_MOMENTS_SQL = _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + """
SELECT count(*) AS cells, avg(points_in_cell) AS mean, stddev_samp(points_in_cell) AS std_dev FROM counts"""

CELL_COUNT_MOMENTS_FULL_GRID_SQL = _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + f"""
SELECT CAST(coalesce(sum(points_in_cell), 0) AS BIGINT) AS total,
  coalesce(sum(points_in_cell), 0) / {_N}.0 AS mean,
  sqrt(greatest(coalesce(sum(points_in_cell * points_in_cell), 0) / {_N}.0
       - (coalesce(sum(points_in_cell), 0) / {_N}.0) * (coalesce(sum(points_in_cell), 0) / {_N}.0), 0)) AS std_dev
FROM counts"""

_SUMS = """,
sums AS (
  SELECT c1.x, c1.y, c1.z, count(*) AS w, sum(c2.points_in_cell) AS sum_wx
  FROM counts c1 JOIN counts c2
    ON abs(c1.x - c2.x) <= 1 AND abs(c1.y - c2.y) <= 1 AND abs(c1.z - c2.z) <= 1
  GROUP BY c1.x, c1.y, c1.z
)"""

CELL_NEIGHBORHOOD_SUMS_SQL = _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + _SUMS + "\nSELECT * FROM sums"

_SCORES = """,
moments AS (SELECT avg(points_in_cell) AS m, stddev_samp(points_in_cell) AS s FROM counts),
scores AS (
  SELECT x, y, z,
    CASE WHEN s > 0 AND ({n}.0 * w - w * w) / ({n}.0 - 1) > 0
      THEN (sum_wx - m * w) / (s * sqrt(({n}.0 * w - w * w) / ({n}.0 - 1))) END AS g_score
  FROM sums, moments
)"""

HOT_CELL_SCORES_ALL_SQL = (
    _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + _SUMS + _SCORES.format(n=_N) + "\nSELECT * FROM scores"
)

_TOP = "\nSELECT x, y, z, g_score FROM scores ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50"

HOT_CELL_ANALYSIS_SQL = _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + _SUMS + _SCORES.format(n=_N) + _TOP

HOT_CELLS_DAY_OF_YEAR_SQL = (
    _prefix("dayofyear(pickup_time)") + _COUNTS.format(grid=_GRID.format(z0=1, z1=366)) + _SUMS
    + _SCORES.format(n=_N_DOY) + _TOP
)

HOT_CELL_ANALYSIS_DEDUPLICATED_SQL = HOT_CELL_ANALYSIS_SQL.replace(
    "FROM trip_lines", """FROM (SELECT * FROM trip_lines
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at, line_id) = 1)""", 1
)

_FULL = f""",
grid AS (
  SELECT CAST(gx AS INTEGER) AS x, CAST(gy AS INTEGER) AS y, CAST(gz AS INTEGER) AS z
  FROM range(-7450, -7369) a(gx), range(4050, 4091) b(gy), range(1, 32) c(gz)
),
full_sums AS (
  SELECT g.x, g.y, g.z,
    (least(g.x + 1, -7370) - greatest(g.x - 1, -7450) + 1)
      * (least(g.y + 1, 4090) - greatest(g.y - 1, 4050) + 1)
      * (least(g.z + 1, 31) - greatest(g.z - 1, 1) + 1) AS w,
    coalesce((SELECT sum(c.points_in_cell) FROM counts c
              WHERE abs(c.x - g.x) <= 1 AND abs(c.y - g.y) <= 1 AND abs(c.z - g.z) <= 1), 0) AS sum_wx,
    coalesce((SELECT c.points_in_cell FROM counts c WHERE c.x = g.x AND c.y = g.y AND c.z = g.z), 0) AS points_in_cell
  FROM grid g
),
full_moments AS (
  SELECT coalesce(sum(points_in_cell), 0) / {_N}.0 AS m,
    sqrt(greatest(coalesce(sum(points_in_cell * points_in_cell), 0) / {_N}.0
      - (coalesce(sum(points_in_cell), 0) / {_N}.0) * (coalesce(sum(points_in_cell), 0) / {_N}.0), 0)) AS s
  FROM counts
),
full_scores AS (
  SELECT x, y, z, points_in_cell,
    CASE WHEN s > 0 THEN (sum_wx - m * w) / (s * sqrt(({_N}.0 * w - w * w) / ({_N}.0 - 1))) END AS g_score
  FROM full_sums, full_moments
)"""

HOT_CELL_SCORES_FULL_GRID_ALL_SQL = (
    _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + _FULL + "\nSELECT x, y, z, g_score FROM full_scores"
)

HOT_CELL_ANALYSIS_FULL_GRID_SQL = (
    _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + _FULL
    + "\nSELECT x, y, z, g_score FROM full_scores ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50"
)

SIGNIFICANT_HOT_CELLS_SQL = (
    _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + _FULL
    + "\nSELECT x, y, z, g_score, CAST(points_in_cell AS BIGINT) AS points_in_cell FROM full_scores WHERE g_score >= 1.96"
)

HOT_CELLS_PER_MONTH_SQL = f"""WITH {parsed_trips_cte()},
trip_cells AS (
  SELECT strftime(pickup_time, '%Y-%m') AS month,
    CAST(floor(x / CAST(0.01 AS DOUBLE)) AS INTEGER) AS x,
    CAST(floor(y / CAST(0.01 AS DOUBLE)) AS INTEGER) AS y,
    CAST(dayofmonth(pickup_time) AS INTEGER) AS z
  FROM parsed_trips WHERE pickup_time IS NOT NULL AND x IS NOT NULL
),
counts AS (
  SELECT month, x, y, z, count(*) AS points_in_cell FROM trip_cells
  WHERE {_GRID.format(z0=1, z1=31)} GROUP BY month, x, y, z
),
sums AS (
  SELECT c1.month, c1.x, c1.y, c1.z, count(*) AS w, sum(c2.points_in_cell) AS sum_wx
  FROM counts c1 JOIN counts c2 ON c1.month = c2.month
    AND abs(c1.x - c2.x) <= 1 AND abs(c1.y - c2.y) <= 1 AND abs(c1.z - c2.z) <= 1
  GROUP BY c1.month, c1.x, c1.y, c1.z
),
moments AS (SELECT month, avg(points_in_cell) AS m, stddev_samp(points_in_cell) AS s FROM counts GROUP BY month),
scores AS (
  SELECT sums.month, x, y, z,
    CASE WHEN s > 0 THEN (sum_wx - m * w) / (s * sqrt(({_N}.0 * w - w * w) / ({_N}.0 - 1))) END AS g_score
  FROM sums JOIN moments USING (month)
)
SELECT month, x, y, z, g_score,
  CAST(row_number() OVER (PARTITION BY month ORDER BY g_score DESC NULLS LAST, x, y, z) AS INTEGER) AS rank
FROM scores QUALIFY rank <= 50"""

CUMULATIVE_CELL_COUNTS_SQL = _prefix() + _COUNTS.format(grid=_GRID.format(z0=1, z1=31)) + """
SELECT CAST(gx AS INTEGER) AS x, CAST(gy AS INTEGER) AS y, CAST(gz AS INTEGER) AS z,
  CAST(coalesce(sum(coalesce(points_in_cell, 0)) OVER (PARTITION BY gy, gz ORDER BY gx), 0) AS BIGINT) AS pickups
FROM (
  SELECT gx, gy, gz, sum(points_in_cell) AS points_in_cell
  FROM range(-7450, -7369) a(gx), range(4050, 4091) b(gy), range(1, 32) c(gz)
  LEFT JOIN counts ON x = gx AND y <= gy AND z <= gz GROUP BY ALL
)"""
