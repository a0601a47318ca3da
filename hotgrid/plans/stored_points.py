"""Range and distance requests answered from a stored point table instead of the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import finite_number, point_x, point_y, rectangle_box, rectangle_corners
from hotgrid.operators.joins import _PAD_ABSOLUTE, _PAD_RELATIVE, planar_distance
from hotgrid.operators.point_store import points_in_boxes, write_points
from hotgrid.plans.spatial import typed_points
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_landmarks, read_task_requests

FARTHEST = 1e308


def request_boxes(requests: DataFrame, table: str) -> DataFrame:
    """`task_id`, box, and for distance requests `centre_x, centre_y, reach`, of the valid requests to `table`.

    `requests` holds task_id, task and args: a range query names a table and a
    rectangle, a distance query a table, a point and a distance above 0.
    """
    task, args = F.lower("task"), F.col("args")
    ranged = (task == "rangequery") & (F.size(args) == 2)
    near = (task == "distancequery") & (F.size(args) == 3)
    centre = [F.when(near, f(F.get(args, F.lit(1)))) for f in (point_x, point_y)]
    number = finite_number(F.get(args, F.lit(2)))
    parsed = requests.where((ranged | near) & (F.get(args, F.lit(0)) == table)).select(
        "task_id",
        *[box.alias(f"box_{i}") for i, box in enumerate(rectangle_box(*rectangle_corners(F.when(ranged, F.get(args, F.lit(1))))))],
        centre[0].alias("centre_x"), centre[1].alias("centre_y"), F.when(near & (number > 0), number).alias("reach"),
    )
    pad = F.col("reach") * (1.0 + _PAD_RELATIVE) + _PAD_ABSOLUTE
    around = [F.col("centre_x") - pad, F.col("centre_y") - pad, F.col("centre_x") + pad, F.col("centre_y") + pad]
    sides = [
        F.greatest(F.least(F.coalesce(f"box_{i}", side), F.lit(FARTHEST)), F.lit(-FARTHEST)).alias(name)
        for i, (name, side) in enumerate(zip(("min_x", "min_y", "max_x", "max_y"), around, strict=True))
    ]
    valid = F.col("box_0").isNotNull() | (F.col("centre_x").isNotNull() & F.col("reach").isNotNull())
    return parsed.where(valid).select("task_id", *sides, "centre_x", "centre_y", "reach")


def stored_point_queries(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the landmarks as typed points, then answer every range and distance request from the store."""
    points = typed_points(read_landmarks(spark, data_dir)).select("point_id", "x", "y")
    store = write_points(points, store_dir or fresh_dir(spark, "points"), "point_id")
    requests = request_boxes(read_task_requests(spark, data_dir).where("app = 'spatial'"), "landmarks")
    away = planar_distance(F.col("x"), F.col("y"), F.col("centre_x"), F.col("centre_y"))
    found = points_in_boxes(spark, store, requests).where(F.col("reach").isNull() | (away <= F.col("reach")))
    return found.select("task_id", "point_id", "x", "y")
