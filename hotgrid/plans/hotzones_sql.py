"""Brute-force SQL (DuckDB) for the hot-zone jobs in `hotzones.py`."""

from hotgrid.plans.sql_fragments import boxes_cte, inside, parsed_trips_cte

_ZONES = boxes_cte("zone_boxes", "taxi_zones", "zone_row, rectangle")
_PREFIX = f"WITH {parsed_trips_cte()},{_ZONES}"

# All (zone row, trip row) pairs with containment, by a nested loop.
_PAIRS = """,
pairs AS (
  SELECT z.zone_row, z.rectangle, t.line_id, t.pickup_time, t.received_at
  FROM zone_boxes z JOIN parsed_trips t ON {cond}
)""".format(cond=inside("z", "t"))

HOT_ZONE_COUNTS_SQL = _PREFIX + _PAIRS + """
SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle ORDER BY rectangle"""

HOT_ZONES_BY_COUNT_SQL = _PREFIX + _PAIRS + """
SELECT rectangle, count, CAST(row_number() OVER (ORDER BY count DESC, rectangle) AS INTEGER) AS rank
FROM (SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle)"""

HOT_ZONES_TOP10_SQL = HOT_ZONES_BY_COUNT_SQL.replace(
    "FROM (SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle)",
    "FROM (SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle) QUALIFY rank <= 10",
)

HOT_ZONES_WITH_EMPTY_SQL = _PREFIX + _PAIRS + """
SELECT d.rectangle, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT rectangle FROM taxi_zones) d
LEFT JOIN (SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle) c USING (rectangle)"""

DUPLICATE_ZONE_LINES_SQL = """
SELECT rectangle, count(*) AS copies, min(zone_row) AS first_row
FROM taxi_zones GROUP BY rectangle HAVING count(*) > 1"""

HOT_ZONES_PER_DAY_SQL = _PREFIX + _PAIRS + """
SELECT rectangle, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS count
FROM pairs WHERE pickup_time IS NOT NULL GROUP BY 1, 2"""

# Only lines received while their day was open: until three days after its end.
HOT_ZONES_PER_DAY_ON_TIME_SQL = HOT_ZONES_PER_DAY_SQL.replace(
    "pickup_time IS NOT NULL", "received_at <= CAST(pickup_time AS DATE) + INTERVAL 4 DAY"
)

HOT_ZONES_PER_HOUR_SQL = _PREFIX + _PAIRS + """
SELECT rectangle, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS count
FROM pairs WHERE pickup_time IS NOT NULL GROUP BY 1, 2"""

ZONE_PICKUP_PAIRS_SQL = _PREFIX + _PAIRS + """
SELECT DISTINCT zone_row, line_id FROM pairs"""

PICKUP_ZONE_MEMBERSHIP_SQL = _PREFIX + """
SELECT t.line_id, any_value(t.x) AS x, any_value(t.y) AS y, count(DISTINCT z.zone_row) AS zones
FROM parsed_trips t LEFT JOIN zone_boxes z ON {cond}
WHERE t.x IS NOT NULL GROUP BY t.line_id""".format(cond=inside("z", "t"))

PICKUPS_OUTSIDE_ZONES_SQL = _PREFIX + """
SELECT DISTINCT t.line_id, t.x, t.y FROM parsed_trips t
WHERE t.x IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zone_boxes z WHERE {cond})""".format(cond=inside("z", "t"))

HOT_ZONE_COUNTS_DEDUPLICATED_SQL = HOT_ZONE_COUNTS_SQL.replace(
    "FROM trip_lines", """FROM (SELECT * FROM trip_lines
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at, line_id) = 1)""", 1
)
