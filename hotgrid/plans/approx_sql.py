"""Exact SQL (DuckDB) for the sketch jobs in `approx.py`.

The jobs return estimates; these queries give the exact figures that the
estimates must lie close to (see the tolerances in the tests).
"""

from hotgrid.plans.sql_fragments import boxes_cte, distance, inside, parsed_trips_cte, points_cte

EXACT_DISTINCT_PICKUP_POINTS_PER_ZONE_SQL = f"""WITH {parsed_trips_cte()},{boxes_cte("zone_boxes", "taxi_zones", "zone_row, rectangle")}
SELECT z.rectangle, CAST(count(DISTINCT (t.x + 0.0, t.y + 0.0)) AS DOUBLE) AS distinct_points
FROM zone_boxes z JOIN parsed_trips t ON {inside('z', 't')} GROUP BY z.rectangle"""

EXACT_CELL_COUNTS_SQL = f"""WITH {parsed_trips_cte()}
SELECT count(*) AS points_in_cell FROM parsed_trips
WHERE pickup_time IS NOT NULL AND x IS NOT NULL
  AND CAST(floor(x / CAST(0.01 AS DOUBLE)) AS INTEGER) BETWEEN -7450 AND -7370
  AND CAST(floor(y / CAST(0.01 AS DOUBLE)) AS INTEGER) BETWEEN 4050 AND 4090
GROUP BY CAST(floor(x / CAST(0.01 AS DOUBLE)) AS INTEGER), CAST(floor(y / CAST(0.01 AS DOUBLE)) AS INTEGER),
  dayofmonth(pickup_time)"""

EXACT_DISTANCE_JOIN_COUNT_SQL = f"""WITH {points_cte("pts", "landmarks", "point_id")}
SELECT CAST(count(*) AS DOUBLE) AS pairs FROM pts l JOIN pts r
  ON abs(l.x - r.x) <= 0.05 AND {distance('l', 'r')} <= 0.05"""

EXACT_PICKUP_POINT_SHARES_SQL = """
SELECT point_text, count(*) / (SELECT count(*) FROM trip_lines) AS share
FROM (SELECT CASE WHEN len(string_split(line, ';')) >= 6 THEN string_split(line, ';')[6] END AS point_text
      FROM trip_lines)
WHERE point_text IS NOT NULL GROUP BY point_text"""
