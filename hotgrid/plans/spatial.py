"""Spatial jobs over the point file (landmarks) and the rectangle file (postal areas)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.parsing import with_point, with_rectangle_box
from hotgrid.functions.sql import register_sql_functions
from hotgrid.operators.filters import distance_filter, range_filter
from hotgrid.operators.joins import distance_join, range_join, valid_distance
from hotgrid.operators.neighbors import nearest_neighbors
from hotgrid.operators.zones import count_in_rectangles
from hotgrid.sources.sinks import count_report, write_count_report
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_landmarks, read_postal_areas

DEFAULT_RECTANGLE = "-98.0,35.0,-97.0,36.0"
DEFAULT_POINT = "-90.2,32.3"


def typed_points(points: DataFrame) -> DataFrame:
    """Points with `x, y` parsed from `point`; rows with null or malformed text are dropped."""
    return with_point(points, "point").where(F.col("x").isNotNull())


def typed_rectangles(rects: DataFrame, normalize: bool = False) -> DataFrame:
    """Rectangles with their box; invalid (and, unless `normalize`, mixed-corner) ones are dropped."""
    return with_rectangle_box(rects, "rectangle", normalize=normalize).where(F.col("min_x").isNotNull())


def _landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_points(read_landmarks(spark, data_dir))


def range_query(points: DataFrame, rectangle: str) -> DataFrame:
    """Typed points inside the rectangle text, borders included."""
    return range_filter(points, rectangle)


def range_query_points(spark: SparkSession, data_dir: str, rectangle: str = DEFAULT_RECTANGLE) -> DataFrame:
    """Landmarks inside one rectangle: `point_id, x, y`."""
    return range_query(_landmarks(spark, data_dir), rectangle).select("point_id", "x", "y")


def distance_query_points(spark: SparkSession, data_dir: str, point: str = DEFAULT_POINT,
                          distance: float = 0.25) -> DataFrame:
    """Landmarks within `distance` of one point: `point_id, x, y, distance`."""
    found = distance_filter(_landmarks(spark, data_dir), point, distance)
    return found.select("point_id", "x", "y", "distance")


def range_join_areas(points: DataFrame, rects: DataFrame) -> DataFrame:
    """(area, point) pairs with the point inside the area's box."""
    return range_join(points, rects)


def range_join_pairs(spark: SparkSession, data_dir: str, normalize: bool = False) -> DataFrame:
    """Every (area_id, point_id) with the postal area containing the landmark."""
    points = _landmarks(spark, data_dir).select("point_id", "x", "y")
    areas = typed_rectangles(read_postal_areas(spark, data_dir), normalize).select("area_id", "min_x", "min_y", "max_x", "max_y")
    return range_join(points, areas).select("area_id", "point_id")


def range_join_pairs_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range join reading any two opposite corners as the box they span."""
    return range_join_pairs(spark, data_dir, normalize=True)


def _sides(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = points.select(F.col("point_id").alias("left_id"), F.col("x").alias("left_x"), F.col("y").alias("left_y"))
    right = points.select(F.col("point_id").alias("right_id"), F.col("x").alias("right_x"), F.col("y").alias("right_y"))
    return left, right


def distance_join_pairs(spark: SparkSession, data_dir: str, distance: float = 0.001) -> DataFrame:
    """Every ordered (left_id, right_id) of landmarks within `distance`, self pairs included."""
    left, right = _sides(_landmarks(spark, data_dir))
    return distance_join(left, right, distance).select("left_id", "right_id", "distance")


def distance_join_categories(spark: SparkSession, data_dir: str, left_category: str = "station",
                             right_category: str = "school", distance: float = 0.01) -> DataFrame:
    """Landmarks of one category paired with landmarks of another within `distance`."""
    points = _landmarks(spark, data_dir)
    left, _ = _sides(points.where(F.col("category") == F.lit(left_category)))
    _, right = _sides(points.where(F.col("category") == F.lit(right_category)))
    return distance_join(left, right, distance).select("left_id", "right_id", "distance")


def area_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmark rows inside each postal area that holds any: `area_id, rectangle, points`."""
    points = _landmarks(spark, data_dir).select("x", "y")
    areas = typed_rectangles(read_postal_areas(spark, data_dir))
    return count_in_rectangles(points, areas, ["area_id", "rectangle"], count="points")


def neighbor_counts(points: DataFrame, distance: float) -> DataFrame:
    """Per point row: `neighbors`, the other rows within `distance` (0 if none).

    Rows at the same location are merged first, with their multiplicity, so a
    repeated point costs one join row instead of a square of copies.
    """
    locations = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("copies"))
    left = locations.select(F.col("x").alias("left_x"), F.col("y").alias("left_y"))
    right = locations.select(F.col("x").alias("right_x"), F.col("y").alias("right_y"), F.col("copies").alias("right_copies"))
    near = (
        distance_join(left, right, distance)
        .groupBy("left_x", "left_y")
        .agg(F.sum("right_copies").alias("_near"))
    )
    joined = points.join(near, (F.col("x") == F.col("left_x")) & (F.col("y") == F.col("left_y")), "left")
    if not valid_distance(distance):
        return joined.select(*points.columns, F.lit(0).cast("long").alias("neighbors"))
    return joined.select(*points.columns, (F.coalesce(F.col("_near"), F.lit(1)) - F.lit(1)).cast("long").alias("neighbors"))


def landmark_neighbor_counts(spark: SparkSession, data_dir: str, distance: float = 0.005) -> DataFrame:
    """For each landmark with a valid point, how many other landmarks lie within `distance`."""
    points = _landmarks(spark, data_dir).select("point_id", "x", "y")
    return neighbor_counts(points, distance).select("point_id", "neighbors")


def nearest_landmarks(spark: SparkSession, data_dir: str, category: str = "hospital", k: int = 3) -> DataFrame:
    """For each landmark, the `k` nearest landmarks of one category, however far away."""
    points = _landmarks(spark, data_dir)
    return nearest_neighbors(points, points.where(F.col("category") == F.lit(category)), k)


def landmark_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmark rows per one-degree square `gx = floor(x), gy = floor(y)`."""
    points = _landmarks(spark, data_dir)
    return points.groupBy(
        F.floor("x").try_cast("int").alias("gx"), F.floor("y").try_cast("int").alias("gy")
    ).agg(F.count(F.lit(1)).alias("points"))


def range_count_report(points: DataFrame, rectangle: str) -> DataFrame:
    return count_report("rangequery", range_query(points, rectangle))


def range_join_count_report(points: DataFrame, rects: DataFrame) -> DataFrame:
    return count_report("rangejoinquery", range_join(points.select("x", "y"), rects.select("min_x", "min_y", "max_x", "max_y")))


def distance_count_report(points: DataFrame, point: str, distance: float) -> DataFrame:
    return count_report("distancequery", distance_filter(points, point, distance))


def distance_join_count_report(left_points: DataFrame, right_points: DataFrame, distance: float) -> DataFrame:
    """Pairs are counted per location, not listed, so dense places cost little more than others."""
    left, right = (
        side.groupBy(F.col("x").alias(f"{name}_x"), F.col("y").alias(f"{name}_y")).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        for side, name in ((left_points, "left"), (right_points, "right"))
    )
    pairs = distance_join(left, right, distance, keep="totals")
    return count_report("distancejoinquery", pairs, rows=F.col("left_rows") * F.col("right_rows"))


def _written(spark: SparkSession, report: DataFrame, out_dir: str | None, purpose: str) -> DataFrame:
    """The two lines of `report`, computed once and written."""
    lines = spark.createDataFrame(report.collect(), report.schema)
    write_count_report(lines, out_dir or fresh_dir(spark, purpose))
    return lines


def range_query_report(spark: SparkSession, data_dir: str, rectangle: str = DEFAULT_RECTANGLE,
                       out_dir: str | None = None) -> DataFrame:
    """Two-line report of the landmarks inside one rectangle, written as one CSV file."""
    return _written(spark, range_count_report(_landmarks(spark, data_dir), rectangle), out_dir, "rangequery")


def range_join_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-line report of the (postal area, landmark) containment pairs, written as one CSV file."""
    report = range_join_count_report(_landmarks(spark, data_dir), typed_rectangles(read_postal_areas(spark, data_dir)))
    return _written(spark, report, out_dir, "rangejoinquery")


def distance_query_report(spark: SparkSession, data_dir: str, point: str = DEFAULT_POINT, distance: float = 0.25,
                          out_dir: str | None = None) -> DataFrame:
    """Two-line report of the landmarks within `distance` of one point, written as one CSV file."""
    return _written(spark, distance_count_report(_landmarks(spark, data_dir), point, distance), out_dir, "distancequery")


def distance_join_report(spark: SparkSession, data_dir: str, distance: float = 0.01,
                         out_dir: str | None = None) -> DataFrame:
    """Two-line report of the ordered landmark pairs within `distance`, written as one CSV file."""
    points = _landmarks(spark, data_dir)
    return _written(spark, distance_join_count_report(points, points, distance), out_dir, "distancejoinquery")


def sql_spatial_functions(spark: SparkSession, data_dir: str, rectangle: str = DEFAULT_RECTANGLE,
                          point: str = DEFAULT_POINT, distance: float = 0.25) -> DataFrame:
    """Evaluate ST_Contains and ST_Within over every landmark through Spark SQL."""
    register_sql_functions(spark)
    view = f"landmarks_{uuid.uuid4().hex[:8]}"
    read_landmarks(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT point_id, ST_Contains(:rectangle, point) AS in_rectangle, "
        f"ST_Within(point, :point, :distance) AS within_distance FROM {view}",
        args={"rectangle": rectangle, "point": point, "distance": float(distance)},
    )
