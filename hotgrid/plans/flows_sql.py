"""Brute-force SQL (DuckDB) for trip flows, strict checks, nearest neighbours and hot-spot trends."""

from hotgrid.plans.sql_fragments import NUMBER_RE, boxes_cte, cells_cte, distance, inside, number, parsed_trips_cte, points_cte

_END = "string_split(replace(replace(f[{i}], '(', ''), ')', ''), ',')"

ZONE_TRIP_FLOWS_SQL = f"""WITH first_lines AS (
  SELECT string_split(line, ';') AS f FROM trip_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at, line_id) = 1
),
parts AS (SELECT {_END.format(i=6)} AS p, {_END.format(i=7)} AS q FROM first_lines),
ends AS (SELECT {number('p[1]')} AS px, {number('p[2]')} AS py, {number('q[1]')} AS qx, {number('q[2]')} AS qy FROM parts),
{boxes_cte('boxes', '(SELECT DISTINCT rectangle FROM taxi_zones)', 'rectangle')}
SELECT a.rectangle AS origin, b.rectangle AS destination, count(*) AS trips
FROM ends
JOIN boxes a ON px BETWEEN a.min_x AND a.max_x AND py BETWEEN a.min_y AND a.max_y
JOIN boxes b ON qx BETWEEN b.min_x AND b.max_x AND qy BETWEEN b.min_y AND b.max_y
GROUP BY ALL"""

_NUMBERS = rf"\s*([+-]?(NaN|Infinity)|{NUMBER_RE})\s*"


def _checked(name: str, key: str, text: str, numbers: int) -> str:
    pattern = _NUMBERS + f"(,{_NUMBERS})" + "{" + str(numbers - 1) + ",},*"
    return f"""SELECT '{name}' AS input, count(*) AS total_rows, count(*) FILTER (bad) AS malformed,
  min({key}) FILTER (bad) AS first_id, CASE WHEN count(*) FILTER (bad) > 0 THEN 'failed' ELSE 'ok' END AS status
FROM (SELECT {key}, coalesce({text} != '' AND NOT regexp_full_match({text}, '{pattern}'), false) AS bad FROM {name})"""


STRICT_INPUT_CHECK_SQL = "\nUNION ALL ".join(
    _checked(*check)
    for check in (
        ("landmarks", "point_id", "point", 2),
        ("postal_areas", "area_id", "rectangle", 4),
        ("taxi_zones", "zone_row", "rectangle", 4),
        ("trip_lines", "line_id", "replace(replace(string_split(line, ';')[6], '(', ''), ')', '')", 2),
    )
)

NEAREST_LANDMARKS_SQL = f"""WITH {points_cte('typed', 'landmarks', 'point_id, category')}
SELECT a.point_id, row_number() OVER (PARTITION BY a.point_id ORDER BY {distance('a', 'b')}, b.point_id) AS rank,
  b.point_id AS neighbor_id, {distance('a', 'b')} AS distance
FROM typed a JOIN typed b ON a.point_id != b.point_id AND b.category = 'hospital'
WHERE a.x IS NOT NULL AND b.x IS NOT NULL
QUALIFY rank <= 3"""

HOT_SPOT_TRENDS_SQL = f"""WITH {parsed_trips_cte()},{cells_cte("CAST(pickup_time AS DATE) - DATE '1970-01-01'")},
counts AS (
  SELECT x, y, z, count(*) AS n FROM trip_cells
  WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND year(pickup_time) BETWEEN 2009 AND 2012 GROUP BY ALL
),
span AS (SELECT min(z) AS a, max(z) AS b, 3321.0 * (max(z) - min(z) + 1) AS cells FROM counts),
grid AS (
  SELECT gx AS x, gy AS y, unnest(range(a, b + 1)) AS z, a, b FROM span, range(-7450, -7369) s(gx), range(4050, 4091) t(gy)
),
steps AS (SELECT unnest([-1, 0, 1]) AS step),
near AS (
  SELECT x + i.step AS x, y + j.step AS y, z + k.step AS z, sum(n) AS sum_wx
  FROM counts, steps i, steps j, steps k GROUP BY ALL
),
blocks AS (
  SELECT x, y, z, coalesce(sum_wx, 0) AS sum_wx,
    (least(x + 1, -7370) - greatest(x - 1, -7450) + 1) * (least(y + 1, 4090) - greatest(y - 1, 4050) + 1)
      * (least(z + 1, b) - greatest(z - 1, a) + 1) AS w
  FROM grid LEFT JOIN near USING (x, y, z)
),
moments AS (
  SELECT any_value(cells) AS cells, sum(n) / any_value(cells) AS m,
    sqrt(sum(n * n) / any_value(cells) - (sum(n) / any_value(cells)) ** 2) AS s FROM counts, span
),
scores AS (SELECT x, y, z, (sum_wx - m * w) / (s * sqrt((cells * w - w * w) / (cells - 1))) AS g FROM blocks, moments),
hot AS (SELECT x, y, count(*) AS hot_days, max(z) AS last_hot FROM scores WHERE g >= 1.96 GROUP BY x, y),
ever AS (SELECT * FROM scores SEMI JOIN hot USING (x, y)),
signs AS (
  SELECT a.x, a.y, sum(sign(b.g - a.g)) AS s FROM ever a JOIN ever b ON a.x = b.x AND a.y = b.y AND a.z < b.z GROUP BY a.x, a.y
),
ties AS (
  SELECT x, y, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM (SELECT x, y, g, count(*) AS t FROM ever GROUP BY x, y, g) GROUP BY x, y
),
tested AS (
  SELECT x, y, hot_days, last_hot, (n * (n - 1) * (2 * n + 5) - tied) / 18.0 AS v, coalesce(s, 0) AS s
  FROM hot JOIN ties USING (x, y) LEFT JOIN signs USING (x, y)
),
trends AS (SELECT *, CASE WHEN v > 0 THEN (s - sign(s)) / sqrt(v) ELSE 0.0 END AS trend_z FROM tested)
SELECT x, y, hot_days, DATE '1970-01-01' + CAST(last_hot AS INTEGER) AS last_hot, trend_z,
  CASE WHEN trend_z >= 1.96 THEN 'rising' WHEN trend_z <= -1.96 THEN 'fading' ELSE 'steady' END AS trend
FROM trends"""
