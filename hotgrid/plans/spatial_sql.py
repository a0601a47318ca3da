"""Brute-force SQL (DuckDB) for the spatial jobs in `spatial.py`.

Joins are nested loops over the parsed tables; parameters are the jobs' defaults.
"""

from hotgrid.plans.sql_fragments import boxes_cte, distance, inside, points_cte

_POINTS = points_cte("pts", "landmarks", "point_id, category")
_AREAS = boxes_cte("areas", "postal_areas", "area_id, rectangle")
_AREAS_NORMALIZED = boxes_cte("areas", "postal_areas", "area_id, rectangle", normalize=True)
_QUERY_BOX = boxes_cte("q", "(SELECT '-98.0,35.0,-97.0,36.0' AS rectangle)", "rectangle")
_CENTRE = points_cte("c", "(SELECT '-90.2,32.3' AS point)", "point")

RANGE_QUERY_POINTS_SQL = f"""WITH {_POINTS},{_QUERY_BOX}
SELECT p.point_id, p.x, p.y FROM pts p, q WHERE {inside('q', 'p')}"""

DISTANCE_QUERY_POINTS_SQL = f"""WITH {_POINTS},{_CENTRE}
SELECT p.point_id, p.x, p.y, {distance('p', 'c')} AS distance
FROM pts p, c WHERE p.x IS NOT NULL AND {distance('p', 'c')} <= 0.25"""

RANGE_JOIN_PAIRS_SQL = f"""WITH {_POINTS},{_AREAS}
SELECT a.area_id, p.point_id FROM areas a JOIN pts p ON {inside('a', 'p')}"""

RANGE_JOIN_PAIRS_NORMALIZED_SQL = f"""WITH {_POINTS},{_AREAS_NORMALIZED}
SELECT a.area_id, p.point_id FROM areas a JOIN pts p ON {inside('a', 'p')}"""

DISTANCE_JOIN_PAIRS_SQL = f"""WITH {_POINTS}
SELECT l.point_id AS left_id, r.point_id AS right_id, {distance('l', 'r')} AS distance
FROM pts l JOIN pts r ON abs(l.x - r.x) <= 0.001 AND {distance('l', 'r')} <= 0.001"""

DISTANCE_JOIN_CATEGORIES_SQL = f"""WITH {_POINTS}
SELECT l.point_id AS left_id, r.point_id AS right_id, {distance('l', 'r')} AS distance
FROM pts l JOIN pts r ON l.category = 'station' AND r.category = 'school' AND {distance('l', 'r')} <= 0.01"""

AREA_POINT_COUNTS_SQL = f"""WITH {_POINTS},{_AREAS}
SELECT a.area_id, a.rectangle, count(*) AS points FROM areas a JOIN pts p ON {inside('a', 'p')}
GROUP BY a.area_id, a.rectangle"""

LANDMARK_NEIGHBOR_COUNTS_SQL = f"""WITH {_POINTS}
SELECT l.point_id, count(r.point_id) AS neighbors
FROM pts l LEFT JOIN pts r ON l.point_id <> r.point_id AND r.x IS NOT NULL
  AND abs(l.x - r.x) <= 0.005 AND {distance('l', 'r')} <= 0.005
WHERE l.x IS NOT NULL GROUP BY l.point_id"""

LANDMARK_GRID_COUNTS_SQL = f"""WITH {_POINTS}
SELECT CAST(floor(x) AS INTEGER) AS gx, CAST(floor(y) AS INTEGER) AS gy, count(*) AS points
FROM pts WHERE x IS NOT NULL GROUP BY 1, 2"""

RANGE_QUERY_REPORT_SQL = f"""WITH {_POINTS},{_QUERY_BOX}
SELECT 1 AS line, 'rangequery' AS value
UNION ALL SELECT 2, CAST(count(*) AS VARCHAR) FROM pts p, q WHERE {inside('q', 'p')}"""

RANGE_JOIN_REPORT_SQL = f"""WITH {_POINTS},{_AREAS}
SELECT 1 AS line, 'rangejoinquery' AS value
UNION ALL SELECT 2, CAST(count(*) AS VARCHAR) FROM areas a JOIN pts p ON {inside('a', 'p')}"""

DISTANCE_QUERY_REPORT_SQL = f"""WITH {_POINTS},{_CENTRE}
SELECT 1 AS line, 'distancequery' AS value
UNION ALL SELECT 2, CAST(count(*) AS VARCHAR) FROM pts p, c WHERE p.x IS NOT NULL AND {distance('p', 'c')} <= 0.25"""

DISTANCE_JOIN_REPORT_SQL = f"""WITH {_POINTS}
SELECT 1 AS line, 'distancejoinquery' AS value
UNION ALL SELECT 2, CAST(count(*) AS VARCHAR)
FROM pts l JOIN pts r ON abs(l.x - r.x) <= 0.01 AND {distance('l', 'r')} <= 0.01"""

SQL_SPATIAL_FUNCTIONS_SQL = f"""WITH {_POINTS},{_QUERY_BOX},{_CENTRE}
SELECT p.point_id,
  coalesce({inside('q', 'p')}, false) AS in_rectangle,
  coalesce({distance('p', 'c')} <= 0.25, false) AS within_distance
FROM pts p, q, c"""
