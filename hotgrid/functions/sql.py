"""Spatial predicates as Spark SQL functions.

`register_sql_functions` defines SQL-language temporary functions, so SQL
users can write the predicates in WHERE and ON clauses. Their bodies are
native expressions that the optimizer inlines: no Python runs per row. A
join written with them is still a nested loop; large joins should use
`hotgrid.operators.joins`.

    ST_Contains(rectangle STRING, point STRING) -> BOOLEAN
    ST_Within(point1 STRING, point2 STRING, distance DOUBLE) -> BOOLEAN
    CalculateX(point STRING) -> INT, CalculateY(point STRING) -> INT
    CalculateZ(pickup_time STRING) -> INT

The last three give the space-time cell of a pickup `(x,y)` at `yyyy-MM-dd HH:mm:ss`:
its 0.01-degree square and day of month, each null if its own part is malformed.

Both return false, never null, for null or malformed text; a distance that
is not a finite number above zero matches nothing (Spark orders NaN above
every number, so it is excluded explicitly).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# The number rule of `hotgrid.functions.parsing`, written with character
# classes so it needs no escaping inside a SQL string literal.
_SQL_NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_STATEMENTS = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_number(text STRING) RETURNS DOUBLE
    RETURN CASE WHEN trim(text) RLIKE '{_SQL_NUMBER_PATTERN}'
                 AND abs(try_cast(trim(text) AS DOUBLE)) < double('Infinity')
           THEN try_cast(trim(text) AS DOUBLE) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_part(text STRING, i INT) RETURNS DOUBLE
    RETURN hotgrid_number(get(split(text, ',', -1), i))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_point_x(text STRING) RETURNS DOUBLE
    RETURN CASE WHEN hotgrid_part(text, 1) IS NOT NULL THEN hotgrid_part(text, 0) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_point_y(text STRING) RETURNS DOUBLE
    RETURN CASE WHEN hotgrid_part(text, 0) IS NOT NULL THEN hotgrid_part(text, 1) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_contains(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE,
        px DOUBLE, py DOUBLE) RETURNS BOOLEAN
    RETURN coalesce((x1 <= px AND px <= x2 AND y1 <= py AND py <= y2)
                 OR (x2 <= px AND px <= x1 AND y2 <= py AND py <= y1), false)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION ST_Contains(rectangle STRING, point STRING) RETURNS BOOLEAN
    RETURN hotgrid_contains(hotgrid_part(rectangle, 0), hotgrid_part(rectangle, 1),
                            hotgrid_part(rectangle, 2), hotgrid_part(rectangle, 3),
                            hotgrid_point_x(point), hotgrid_point_y(point))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_within(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE,
        distance DOUBLE) RETURNS BOOLEAN
    RETURN coalesce(distance > 0 AND distance < double('Infinity')
                    AND sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2)) <= distance, false)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION ST_Within(point1 STRING, point2 STRING, distance DOUBLE) RETURNS BOOLEAN
    RETURN hotgrid_within(hotgrid_point_x(point1), hotgrid_point_y(point1),
                          hotgrid_point_x(point2), hotgrid_point_y(point2), distance)""",
    *[
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(point STRING) RETURNS INT
    RETURN try_cast(floor(hotgrid_part(translate(point, '()', ''), {part}) / double(0.01)) AS INT)"""
        for name, part in (("CalculateX", 0), ("CalculateY", 1))
    ],
    """CREATE OR REPLACE TEMPORARY FUNCTION CalculateZ(pickup_time STRING) RETURNS INT
    RETURN CASE WHEN pickup_time NOT LIKE '0000%' AND pickup_time RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
           THEN dayofmonth(try_cast(pickup_time AS TIMESTAMP_NTZ)) END""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Define the functions above, and their helpers, for this session."""
    for statement in _STATEMENTS:
        spark.sql(statement)
