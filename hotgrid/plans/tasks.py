"""Command entry points: run a list of task requests in order and report each outcome.

A task request names a task (case-insensitive), its arguments (table names
first, then a rectangle, a point or a distance) and an output folder. The
request list is a small command queue, so it is read into the Spark driver; the
tasks themselves run as Spark jobs over the named tables. A failing task is
reported as 'error' and does not stop the ones after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.plans.hotcells import hot_cells, write_hot_cells
from hotgrid.plans.hotzones import hot_zones, write_hot_zones
from hotgrid.plans.spatial import (
    distance_count_report,
    distance_join_count_report,
    range_count_report,
    range_join_count_report,
    typed_points,
    typed_rectangles,
)
from hotgrid.sources.sinks import write_count_report
from hotgrid.sources.storage import fresh_dir
from hotgrid.sources.tables import read_table, read_task_requests

# Argument kinds per task: a table of a given kind, or a literal value.
SPATIAL_TASKS = {
    "rangequery": ("points", "rectangle"),
    "rangejoinquery": ("points", "rectangles"),
    "distancequery": ("points", "point", "distance"),
    "distancejoinquery": ("points", "points", "distance"),
}
HOTSPOT_TASKS = {
    "hotzoneanalysis": ("trips", "zones"),
    "hotcellanalysis": ("trips",),
}
# Which table names each app accepts for each table kind.
SPATIAL_TABLES = {"points": ("landmarks",), "rectangles": ("postal_areas",)}
HOTSPOT_TABLES = {"trips": ("trip_lines",), "zones": ("taxi_zones",)}

_TABLE_KINDS = ("points", "rectangles", "trips", "zones")


@dataclass(frozen=True)
class Task:
    task_id: int
    task: str
    args: list
    output_path: str


def _requests(spark: SparkSession, data_dir: str, app: str) -> list[Task]:
    rows = read_task_requests(spark, data_dir).where(F.col("app") == app).orderBy("task_id").collect()
    return [Task(r["task_id"], (r["task"] or "").lower(), list(r["args"] or []), r["output_path"] or "") for r in rows]


def _check(task: Task, signatures: dict, tables: dict) -> str | None:
    """Why the task cannot run, or None."""
    kinds = signatures.get(task.task)
    if kinds is None:
        return "unknown task"
    if len(task.args) != len(kinds):
        return "wrong number of arguments"
    for kind, arg in zip(kinds, task.args):
        if kind in _TABLE_KINDS and arg not in tables.get(kind, ()):
            return f"unknown table {arg!r} for {kind}"
    return None


def _distance(text: str) -> float:
    try:
        return float(text)
    except (TypeError, ValueError):
        return float("nan")


def _output(out_root: str, output_path: str) -> str:
    return f"{out_root.rstrip('/')}/{output_path.lstrip('/')}"


def _results(spark: SparkSession, rows: list, count_name: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("task_id", T.LongType()),
            T.StructField("task", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField(count_name, T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


class _TypedTables:
    """Typed point and rectangle tables of one run, parsed once and shared by its tasks.

    Persisted with spill to disk and released when the run ends; a lost
    cached block is recomputed from the table.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir, self.cache = spark, data_dir, {}

    def points(self, name: str) -> DataFrame:
        return self._get(name, lambda df: typed_points(df).select("point_id", "x", "y"))

    def rectangles(self, name: str) -> DataFrame:
        return self._get(name, lambda df: typed_rectangles(df).select("min_x", "min_y", "max_x", "max_y"))

    def _get(self, name: str, typed) -> DataFrame:
        if name not in self.cache:
            self.cache[name] = typed(read_table(self.spark, self.data_dir, name)).persist(StorageLevel.MEMORY_AND_DISK)
        return self.cache[name]

    def release(self) -> None:
        for df in self.cache.values():
            df.unpersist()


def _spatial_report(tables: _TypedTables, task: Task) -> DataFrame:
    a = task.args
    if task.task == "rangequery":
        return range_count_report(tables.points(a[0]), a[1])
    if task.task == "rangejoinquery":
        return range_join_count_report(tables.points(a[0]), tables.rectangles(a[1]))
    if task.task == "distancequery":
        return distance_count_report(tables.points(a[0]), a[1], _distance(a[2]))
    return distance_join_count_report(tables.points(a[0]), tables.points(a[1]), _distance(a[2]))


def _raise_faults(faults: list[tuple[Task, Exception]]) -> None:
    """Report well-formed tasks that failed while running; the others have finished by then."""
    if faults:
        raise ExceptionGroup(f"tasks {[task.task_id for task, _ in faults]} failed", [fault for _, fault in faults])


def run_spatial_tasks(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Run the 'spatial' requests in task_id order; write each ok task's count report under `out_root`."""
    rows, faults = [], []
    tables = _TypedTables(spark, data_dir)
    try:
        for task in _requests(spark, data_dir, "spatial"):
            problem = _check(task, SPATIAL_TASKS, SPATIAL_TABLES)
            if problem is not None:
                rows.append((task.task_id, task.task, "error", None))
                continue
            try:
                report = _spatial_report(tables, task).cache()
                count = int(report.where(F.col("line") == 2).first()["value"])
                write_count_report(report, _output(out_root, task.output_path))
                report.unpersist()
                rows.append((task.task_id, task.task, "ok", count))
            except Exception as fault:
                faults.append((task, fault))
    finally:
        tables.release()
    _raise_faults(faults)
    return _results(spark, rows, "result_count")


def run_hotspot_tasks(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Run the 'hotspot' requests in task_id order; write each ok task's result as one CSV file."""
    rows, faults = [], []
    for task in _requests(spark, data_dir, "hotspot"):
        problem = _check(task, HOTSPOT_TASKS, HOTSPOT_TABLES)
        if problem is not None:
            rows.append((task.task_id, task.task, "error", None))
            continue
        try:
            out = _output(out_root, task.output_path)
            trips = read_table(spark, data_dir, task.args[0])
            if task.task == "hotzoneanalysis":
                write_hot_zones(hot_zones(trips, read_table(spark, data_dir, task.args[1])), out)
            else:
                write_hot_cells(hot_cells(trips), out)
            written = spark.read.schema("value STRING").csv(out).count()
            rows.append((task.task_id, task.task, "ok", written))
        except Exception as fault:
            faults.append((task, fault))
    _raise_faults(faults)
    return _results(spark, rows, "result_rows")


def spatial_task_run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run every spatial task request; outputs go under `out_root` (a fresh folder by default)."""
    return run_spatial_tasks(spark, data_dir, out_root or fresh_dir(spark, "spatial_tasks"))


def hotspot_task_run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run every hot-zone and hot-cell task request; outputs go under `out_root` (fresh by default)."""
    return run_hotspot_tasks(spark, data_dir, out_root or fresh_dir(spark, "hotspot_tasks"))
