"""Late files, corrected dates, failing tasks, tiny distances and cells in SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hotgrid.plans import merges, pickups, spatial, tasks
from hotgrid.plans.hotcells import pickup_cells
from hotgrid.sources.tables import read_taxi_zones, read_trip_lines


def test_a_corrected_date_replaces_its_counts(spark, data_root, tmp_path):
    trips, zones = read_trip_lines(spark, f"{data_root}/sf0.001"), read_taxi_zones(spark, f"{data_root}/sf0.001")
    table = str(tmp_path / "daily")
    date = trips.select(F.min(F.to_date("received_at"))).first()[0]
    merges.merge_arrival_date(trips, zones, table, date)
    assert merges.zone_totals(spark, table).count() > 0
    merges.merge_arrival_date(trips.limit(0), zones, table, date)
    merges.merge_arrival_date(trips, zones, table, dt.date(1999, 1, 1))
    assert merges.zone_totals(spark, table).count() == 0
    assert merges.merged_dates(spark, table) == [dt.date(1999, 1, 1), date]


def test_a_failing_task_is_raised_after_the_others_ran(spark, data_root, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(tasks, "range_count_report", fail)
    with pytest.raises(ExceptionGroup) as raised:
        tasks.run_spatial_tasks(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert all("disk full" in str(e) for e in raised.value.exceptions)
    assert any(tmp_path.rglob("part-*"))


@pytest.mark.parametrize("distance", [1e-12, 1e-19])
def test_tiny_distances_count_repeated_points_without_listing_them(spark, distance):
    points = spark.range(100_000).select(F.col("id").alias("point_id"), F.lit(-97.5).alias("x"), F.lit(35.5).alias("y"))
    report = spatial.distance_join_count_report(points, points, distance).orderBy("line").collect()
    assert [r["value"] for r in report] == ["distancejoinquery", str(100_000**2)]


def test_sql_cells_of_valid_lines_are_the_pickup_cells(spark, data_root):
    cells = pickups.sql_cell_functions(spark, f"{data_root}/sf0.01").dropna().select("line_id", "x", "y", "z")
    want = pickup_cells(spark, f"{data_root}/sf0.01").select("line_id", "x", "y", "z")
    assert sorted(map(tuple, cells.collect())) == sorted(map(tuple, want.collect()))
