"""Brute-force SQL (DuckDB) for the ingest and quality jobs in `ingest.py`."""

from hotgrid.plans.sql_fragments import boxes_cte, parsed_trips_cte, points_cte

TRIP_LINE_INGEST_SQL = f"""WITH {parsed_trips_cte()}
SELECT DISTINCT line_id, source_file, line_no, received_at, pickup_time, x, y, status FROM parsed_trips"""

LANDMARK_POINT_PARSE_SQL = f"""WITH {points_cte("pts", "landmarks", "point_id, point, category")}
SELECT point_id, point, category, x, y,
  CASE WHEN point IS NULL THEN 'null' WHEN x IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM pts"""

POSTAL_AREA_PARSE_SQL = f"""WITH {boxes_cte("areas", "postal_areas", "area_id, rectangle", normalize=True)}
SELECT area_id, rectangle,
  CASE WHEN status = 'ok' THEN min_x END AS min_x, CASE WHEN status = 'ok' THEN min_y END AS min_y,
  CASE WHEN status = 'ok' THEN max_x END AS max_x, CASE WHEN status = 'ok' THEN max_y END AS max_y, status
FROM (
  SELECT *, CASE WHEN a IS NULL OR b IS NULL OR c IS NULL OR d IS NULL THEN 'invalid'
                 WHEN (a < c AND b > d) OR (a > c AND b < d) THEN 'mixed' ELSE 'ok' END AS status
  FROM areas)"""

TRIP_FILE_QUALITY_REPORT_SQL = f"""WITH {parsed_trips_cte()},
ids AS (SELECT DISTINCT line_id, source_file, line_no, status, received_at, pickup_time FROM parsed_trips)
SELECT f.source_file, f.total_rows, i.distinct_ids, i.distinct_lines, i.ok, i.empty, i.short, i.bad_time,
  i.bad_point, i.late
FROM (SELECT source_file, count(*) AS total_rows FROM trip_lines GROUP BY source_file) f
JOIN (
  SELECT source_file, count(DISTINCT line_id) AS distinct_ids, count(DISTINCT line_no) AS distinct_lines,
    count(DISTINCT CASE WHEN status = 'ok' THEN line_id END) AS ok,
    count(DISTINCT CASE WHEN status = 'empty' THEN line_id END) AS empty,
    count(DISTINCT CASE WHEN status = 'short' THEN line_id END) AS short,
    count(DISTINCT CASE WHEN status = 'bad_time' THEN line_id END) AS bad_time,
    count(DISTINCT CASE WHEN status = 'bad_point' THEN line_id END) AS bad_point,
    count(DISTINCT CASE WHEN status = 'ok' AND received_at > pickup_time + INTERVAL 48 HOUR THEN line_id END) AS late
  FROM ids GROUP BY source_file
) i USING (source_file)"""

TRIP_LINE_DEDUP_SQL = """
SELECT line_id, source_file, line_no, received_at, line FROM trip_lines
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at, line_id) = 1"""
