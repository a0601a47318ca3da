"""Brute-force SQL (DuckDB) for the jobs in `pickups.py`, with their default parameters."""

from hotgrid.plans.sql_fragments import boxes_cte, distance, inside, parsed_trips_cte, points_cte

PICKUPS_IN_WINDOW_SQL = f"""WITH {parsed_trips_cte()},{boxes_cte("q", "(SELECT '-74.0,40.74,-73.97,40.77' AS rectangle)", "rectangle")}
SELECT DISTINCT t.line_id, t.pickup_time, t.x, t.y FROM parsed_trips t, q
WHERE t.pickup_time >= TIMESTAMP '2009-01-10 00:00:00' AND t.pickup_time < TIMESTAMP '2009-01-17 00:00:00'
  AND {inside('q', 't')}"""

PICKUPS_NEAR_POINT_DAILY_SQL = f"""WITH {parsed_trips_cte()},{points_cte("c", "(SELECT '-73.985,40.755' AS point)", "point")}
SELECT CAST(t.pickup_time AS DATE) AS pickup_date, count(*) AS pickups FROM parsed_trips t, c
WHERE t.pickup_time IS NOT NULL AND t.x IS NOT NULL AND {distance('t', 'c')} <= 0.005
GROUP BY 1"""
