"""The six analyses run from plain text files to CSV results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.plans.hotcells import hot_cells, write_hot_cells
from hotgrid.plans.hotzones import hot_zones, write_hot_zones
from hotgrid.plans.spatial import (
    DEFAULT_POINT,
    DEFAULT_RECTANGLE,
    distance_count_report,
    distance_join_count_report,
    range_count_report,
    range_join_count_report,
)
from hotgrid.sources.sinks import write_count_report
from hotgrid.sources.text import read_lines, read_point_file, read_rectangle_file, read_trip_file


def result_lines(spark: SparkSession, path: str) -> DataFrame:
    """`line_no, line` of the one summary file in folder `path`, its text unchanged."""
    text = F.rtrim(F.col("value"), F.lit("\n"))
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return lines.select((F.col("at") + 1).alias("line_no"), "line")


def run_text_analyses(spark: SparkSession, points_path: str, rectangles_path: str, zones_path: str, trips_path: str,
                      out_dir: str, rectangle: str = DEFAULT_RECTANGLE, point: str = DEFAULT_POINT,
                      distance: float = 0.25, join_distance: float = 0.01) -> DataFrame:
    """Run every analysis on headerless text files; each writes one CSV file to its folder under `out_dir`.

    Returns all written lines as `analysis, line_no, line`.
    """
    points = read_point_file(spark, points_path).where("x IS NOT NULL")
    areas = read_rectangle_file(spark, rectangles_path).where("min_x IS NOT NULL")
    zones = read_lines(spark, zones_path, "rectangle").withColumn("zone_row", F.monotonically_increasing_id())
    trips = read_trip_file(spark, trips_path)
    reports = {
        "rangequery": range_count_report(points, rectangle),
        "rangejoinquery": range_join_count_report(points, areas),
        "distancequery": distance_count_report(points, point, distance),
        "distancejoinquery": distance_join_count_report(points, points, join_distance),
    }
    for name, report in reports.items():
        write_count_report(report, f"{out_dir}/{name}")
    write_hot_zones(hot_zones(trips, zones), f"{out_dir}/hotzoneanalysis")
    write_hot_cells(hot_cells(trips), f"{out_dir}/hotcellanalysis", with_score=False)
    written = [
        result_lines(spark, f"{out_dir}/{name}").select(F.lit(name).alias("analysis"), "line_no", "line")
        for name in (*reports, "hotzoneanalysis", "hotcellanalysis")
    ]
    return reduce(DataFrame.unionByName, written)
