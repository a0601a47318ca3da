"""Ingest, quality, dedup and pickup-filter jobs against their brute-force SQL."""

import pytest

from hotgrid.plans import ingest, ingest_sql, merges, hotzones_sql, pickups, pickups_sql
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "trip_line_ingest": (ingest.trip_line_ingest, ingest_sql.TRIP_LINE_INGEST_SQL),
    "landmark_point_parse": (ingest.landmark_point_parse, ingest_sql.LANDMARK_POINT_PARSE_SQL),
    "postal_area_parse": (ingest.postal_area_parse, ingest_sql.POSTAL_AREA_PARSE_SQL),
    "trip_file_quality_report": (ingest.trip_file_quality_report, ingest_sql.TRIP_FILE_QUALITY_REPORT_SQL),
    "trip_line_dedup": (ingest.trip_line_dedup, ingest_sql.TRIP_LINE_DEDUP_SQL),
    "trip_lines_first_delivery": (ingest.trip_lines_first_delivery, ingest_sql.TRIP_LINE_DEDUP_SQL),
    "pickups_in_window": (pickups.pickups_in_window, pickups_sql.PICKUPS_IN_WINDOW_SQL),
    "pickups_near_point_daily": (pickups.pickups_near_point_daily, pickups_sql.PICKUPS_NEAR_POINT_DAILY_SQL),
    "hot_zone_counts_daily_merge": (merges.hot_zone_counts_daily_merge, hotzones_sql.HOT_ZONE_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_brute_force_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_ingest_writes_ok_and_quarantine_partitions(spark, data_root, tmp_path):
    out = str(tmp_path / "ingest")
    classified = ingest.trip_line_ingest(spark, f"{data_root}/odd", out_dir=out)
    written = spark.read.parquet(out)
    statuses = {r["status"] for r in written.select("status").distinct().collect()}
    assert "ok" in statuses and statuses <= {"ok", "empty", "short", "bad_time", "bad_point"}
    quarantined = written.where("status != 'ok'")
    assert quarantined.where("line IS NULL").count() == 0
    assert written.count() == classified.count()


def test_merge_is_idempotent_and_order_free(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from hotgrid.operators.dedup import first_delivery, merge_trip_lines
    from hotgrid.sources.tables import read_trip_lines

    trips = read_trip_lines(spark, f"{data_root}/odd")
    want = sorted(map(tuple, first_delivery(trips).collect()))
    table = str(tmp_path / "clean")
    late = trips.where(F.dayofmonth("received_at") > 15)
    early = trips.where(F.dayofmonth("received_at") <= 15)
    merge_trip_lines(spark, late, table)
    merge_trip_lines(spark, early, table)
    got = merge_trip_lines(spark, late, table)
    assert sorted(map(tuple, got.select("line_id", "source_file", "line_no", "received_at", "line").collect())) == want


def test_daily_merge_rerun_adds_nothing(spark, data_root, tmp_path):
    from hotgrid.sources.tables import read_taxi_zones, read_trip_lines

    data_dir = f"{data_root}/sf0.001"
    trips, zones = read_trip_lines(spark, data_dir), read_taxi_zones(spark, data_dir)
    table = str(tmp_path / "daily")
    dates = sorted(r[0] for r in trips.selectExpr("to_date(received_at)").distinct().collect())
    for d in dates[:3] + dates[:3]:
        merges.merge_arrival_date(trips, zones, table, d)
    assert merges.merged_dates(spark, table) == dates[:3]
    once = sorted(map(tuple, merges.zone_totals(spark, table).collect()))
    merges.merge_arrival_date(trips, zones, table, dates[1])
    assert sorted(map(tuple, merges.zone_totals(spark, table).collect())) == once
