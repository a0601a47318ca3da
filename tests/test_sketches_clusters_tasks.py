"""Sketch estimates against exact figures, clusters against union-find, task runs against single jobs."""

import collections
import math

import pytest

from hotgrid.plans import approx, approx_sql, clusters, forecast, hotcells_sql, spatial, tasks
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_locations_within_five_percent(spark, sf01):
    got = {r[0]: r[1] for r in approx.approx_distinct_pickup_points_per_zone(spark, sf01).collect()}
    want = {r[0]: r[1] for r in duck_for(sf01).execute(approx_sql.EXACT_DISTINCT_PICKUP_POINTS_PER_ZONE_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_quantile_ranks_within_tolerance(spark, sf01):
    rows = approx.approx_cell_count_quantiles(spark, sf01).collect()
    values = sorted(r[0] for r in duck_for(sf01).execute(approx_sql.EXACT_CELL_COUNTS_SQL).fetchall())
    n = len(values)
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99, 1.0]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        target = math.ceil(r["quantile"] * n)
        assert ranks and (ranks[0] - 0.01 * n <= target <= ranks[-1] + 0.01 * n)
    assert rows[-1]["value"] == values[-1]


def test_distance_join_size(spark, sf01):
    got = approx.approx_distance_join_count(spark, sf01).first()["pairs"]
    want = duck_for(sf01).execute(approx_sql.EXACT_DISTANCE_JOIN_COUNT_SQL).fetchall()[0][0]
    assert abs(got - want) <= 0.05 * want


def test_heavy_pickup_points(spark, sf01):
    got = {r[0]: r[1] for r in approx.approx_heavy_pickup_points(spark, sf01).collect()}
    shares = duck_for(sf01).execute(approx_sql.EXACT_PICKUP_POINT_SHARES_SQL).fetchall()
    for text, share in shares:
        if share > 0.01:
            assert text in got and abs(got[text] - share) <= 0.001
        if share < 0.009:
            assert text not in got


def _union_find(nodes, linked):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in linked:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return groups


def test_hot_cell_clusters(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sig = duck_for(data_dir).execute(hotcells_sql.SIGNIFICANT_HOT_CELLS_SQL).fetchall()
    cells = {(r[0], r[1], r[2]): r[4] for r in sig}
    linked = [(c, (c[0] + a, c[1] + b, c[2] + d)) for c in cells for a in (-1, 0, 1) for b in (-1, 0, 1)
              for d in (-1, 0, 1) if (c[0] + a, c[1] + b, c[2] + d) in cells]
    want = set()
    for members in _union_find(cells, linked).values():
        first, total = min(members), sum(cells[c] for c in members)
        want |= {(*c, *first, len(members), total) for c in members}
    assert set(map(tuple, clusters.hot_cell_clusters(spark, data_dir).collect())) == want


def test_landmark_proximity_clusters(spark, data_root):
    data_dir = f"{data_root}/odd"
    points = [(r["point_id"], r["x"], r["y"]) for r in
              spatial.typed_points(spatial.read_landmarks(spark, data_dir)).select("point_id", "x", "y").collect()]
    linked = [(a[0], b[0]) for i, a in enumerate(points) for b in points[i + 1:]
              if math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) <= 0.005]
    groups = _union_find([p[0] for p in points], linked)
    want = {(pid, min(m), len(m)) for m in groups.values() for pid in m}
    assert set(map(tuple, clusters.landmark_proximity_clusters(spark, data_dir).collect())) == want


def test_spatial_task_run_matches_single_reports(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "tasks")
    result = {r["task_id"]: r for r in tasks.spatial_task_run(spark, data_dir, out_root=out).collect()}
    requests = spark.read.parquet(f"{data_dir}/task_requests.parquet").where("app = 'spatial'").collect()
    assert set(result) == {r["task_id"] for r in requests}
    points = spatial.typed_points(spatial.read_landmarks(spark, data_dir))
    for r in requests:
        got = result[r["task_id"]]
        name, args = r["task"].lower(), list(r["args"])
        if got["status"] == "error":
            assert got["result_count"] is None
            continue
        if name == "rangequery":
            want = spatial.range_query(points, args[1]).count()
        elif name == "distancequery":
            want = spatial.distance_filter(points, args[1], float(args[2])).count()
        elif name == "distancejoinquery":
            want = int(spatial.distance_join_count_report(points, points, float(args[2])).where("line = 2").first()[1])
        else:
            want = int(spatial.range_join_report(spark, data_dir).where("line = 2").first()[1])
        assert got["result_count"] == want, r
        lines = [x[0] for x in spark.read.text(f"{out}/{r['output_path']}").collect()]
        assert lines == [name, str(want)]
    assert result[280]["status"] == "error" and result[140]["status"] == "error" and result[50]["status"] == "error"


def test_hotspot_task_run(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    result = {r["task_id"]: r for r in tasks.hotspot_task_run(spark, data_dir, out_root=str(tmp_path)).collect()}
    assert result[120]["status"] == "error" and result[150]["status"] == "error"
    assert result[70]["result_rows"] == 50
    zones = spark.read.parquet(f"{data_dir}/task_requests.parquet").where("task_id = 40").first()["output_path"]
    written = spark.read.csv(f"{tmp_path}/{zones}").collect()
    assert len(written) == result[40]["result_rows"]
    assert [r[0] for r in written] == sorted(r[0] for r in written)


def test_forecast_beats_flat_baseline_on_held_out_weeks(spark, sf01):
    import datetime as dt

    from hotgrid.sources.tables import read_trip_lines

    daily = forecast.daily_cell_counts(read_trip_lines(spark, sf01)).cache()
    model, flat = 0.0, 0.0
    for until in (dt.date(2009, 2, 21), dt.date(2009, 3, 7), dt.date(2009, 3, 21)):
        row = forecast.forecast_error(spark, daily, until).first()
        model, flat = model + row["model_mae"], flat + row["flat_mae"]
    assert model < flat
    rows = forecast.cell_demand_forecast(spark, sf01)
    assert rows.count() == 81 * 41 * 7
    assert rows.where("predicted_pickups < 0").count() == 0


def test_proximity_clusters_chains_and_blobs(spark):
    import random

    rng = random.Random(5)
    # Made-up points: a chain spaced just under the distance, a dense blob, repeats and strays.
    pts = [(i, i * 0.95, 0.0) for i in range(12)]
    pts += [(100 + i, 20 + rng.uniform(0, 0.4), 20 + rng.uniform(0, 0.4)) for i in range(40)]
    pts += [(200, 20.1, 20.1), (201, 20.1, 20.1), (202, 50.0, 50.0), (203, 50.0, 51.0), (204, 50.0, 52.0001)]
    pts += [(300 + i, rng.uniform(-30, -20), rng.uniform(-30, -20)) for i in range(60)]
    df = spark.createDataFrame(pts, "point_id long, x double, y double")
    got = set(map(tuple, clusters.proximity_clusters(df, 1.0).collect()))
    linked = [(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1:]
              if math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) <= 1.0]
    groups = _union_find([p[0] for p in pts], linked)
    assert got == {(pid, min(m), len(m)) for m in groups.values() for pid in m}
    assert {r[0]: r[1] for r in got}[11] == 0
