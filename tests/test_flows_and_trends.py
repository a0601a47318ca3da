"""Trip flows, strict checks, nearest neighbours, hot-spot trends and large rectangles."""

import pytest
from pyspark.sql import functions as F

from hotgrid.operators.dedup import merge_trip_lines
from hotgrid.operators.joins import range_join
from hotgrid.operators.neighbors import candidates_in_reach, nearest_neighbors
from hotgrid.plans import flows, flows_sql, spatial, trends, validation
from hotgrid.sources.tables import read_trip_lines
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "zone_trip_flows": (flows.zone_trip_flows, flows_sql.ZONE_TRIP_FLOWS_SQL),
    "strict_input_check": (validation.strict_input_check, flows_sql.STRICT_INPUT_CHECK_SQL),
    "nearest_landmarks": (spatial.nearest_landmarks, flows_sql.NEAREST_LANDMARKS_SQL),
    "hot_spot_trends": (trends.hot_spot_trends, flows_sql.HOT_SPOT_TRENDS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_brute_force_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_root}/{folder}"), duck_for(f"{data_root}/{folder}"), sql)


def test_nearest_neighbors_with_few_candidates_and_one_location(spark):
    points = spark.createDataFrame([(i, 1.0, 2.0) for i in range(5)], "point_id long, x double, y double")
    got = nearest_neighbors(points, points.where("point_id < 3"), 3)
    assert {(r[0], r[2]) for r in got.collect()} == {(p, c) for p in range(5) for c in range(3) if p != c}
    assert nearest_neighbors(points, points.limit(0), 3).count() == 0


def test_few_candidates_are_ranked_for_each_location(spark):
    points = spark.range(2000).select(F.col("id").alias("point_id"), F.rand(1).alias("x"), F.rand(2).alias("y"))
    points = points.localCheckpoint()
    met = candidates_in_reach(points, points, 4).groupBy("x", "y").count()
    least, average = met.agg(F.min("count"), F.avg("count")).first()
    assert met.count() == 2000
    assert least >= 4
    assert average < 25


def test_strict_read_quotes_the_malformed_text(spark, tmp_path):
    rows = spark.createDataFrame([(1, "1,2", None), (2, "1,north", None)], "point_id long, point string, category string")
    rows.write.parquet(f"{tmp_path}/landmarks.parquet")
    with pytest.raises(Exception, match="1,north"):
        validation.read_strict(spark, str(tmp_path), "landmarks").count()


def test_rectangles_as_wide_as_numbers_go(spark):
    points = spark.createDataFrame([(0.5, 0.5), (-1e300, 3.0)], "x double, y double")
    boxes = [(1, 0.0, 0.0, 1.0, 1.0), (2, -1.7e308, -1.7e308, 1.7e308, 1.7e308)]
    rects = spark.createDataFrame(boxes, "area long, min_x double, min_y double, max_x double, max_y double")
    found = range_join(points, rects).select("area", "y").collect()
    assert sorted(map(tuple, found)) == [(1, 0.5), (2, 0.5), (2, 3.0)]


def test_merging_one_arrival_leaves_the_files_of_others_alone(spark, data_root, tmp_path):
    trips = read_trip_lines(spark, f"{data_root}/sf0.001")
    table = str(tmp_path / "table")
    merge_trip_lines(spark, trips, table)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    one_file = trips.agg(F.max("source_file")).first()[0]
    merged = merge_trip_lines(spark, trips.where(F.col("source_file") == one_file), table)
    after = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert len({p.parent for p in before.items() ^ after.items() for p in [p[0]]}) == 1
    assert merged.count() == trips.select("source_file", "line_no").distinct().count()
