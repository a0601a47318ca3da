"""Grid-bucketed joins against brute force, with boundary and odd cases."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotgrid.operators.joins import distance_join, range_join


def _brute_range(points, rects):
    return sorted(
        (pid, rid)
        for pid, x, y in points
        for rid, a, b, c, d in rects
        if a <= x <= c and b <= y <= d
    )


def _range(spark, points, rects, **kw):
    p = spark.createDataFrame(points, "pid long, x double, y double")
    r = spark.createDataFrame(rects, "rid long, min_x double, min_y double, max_x double, max_y double")
    return sorted((row["pid"], row["rid"]) for row in range_join(p, r, **kw).collect())


def test_range_join_with_huge_and_empty_rectangles(spark):
    rng = random.Random(7)
    points = [(i, rng.uniform(-10, 10), rng.uniform(-10, 10)) for i in range(300)]
    points += [(1000, 0.0, 0.0), (1001, 0.0, 0.0), (1002, 1.0, 1.0)]
    rects = [(j, *(lambda x, y, w, h: (x, y, x + w, y + h))(rng.uniform(-10, 10), rng.uniform(-10, 10),
                                                                rng.uniform(0, 1), rng.uniform(0, 1)))
             for j in range(60)]
    rects += [(100, -50.0, -50.0, 50.0, 50.0), (101, 1.0, 1.0, 1.0, 1.0), (102, 0.0, 0.0, 0.0, 5.0)]
    want = _brute_range(points, rects)
    assert _range(spark, points, rects) == want
    assert _range(spark, points, rects, cell_size=0.01, max_cells_per_axis=4) == want
    assert _range(spark, points, rects, broadcast_bytes=0) == want


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=25),
    st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20), st.integers(0, 30), st.integers(0, 30)),
             min_size=1, max_size=8),
    st.sampled_from([0.5, 1.0, 3.0, 16.0]),
)
def test_range_join_property(spark, pts, rs, cell):
    points = [(i, x / 4, y / 4) for i, (x, y) in enumerate(pts)]
    rects = [(j, x / 4, y / 4, (x + w) / 4, (y + h) / 4) for j, (x, y, w, h) in enumerate(rs)]
    assert _range(spark, points, rects, cell_size=cell, max_cells_per_axis=4) == _brute_range(points, rects)


def _dist(spark, left, right, d, **kw):
    lf = spark.createDataFrame(left, "left_id long, left_x double, left_y double")
    rf = spark.createDataFrame(right, "right_id long, right_x double, right_y double")
    return sorted((r["left_id"], r["right_id"]) for r in distance_join(lf, rf, d, **kw).collect())


def _brute_dist(left, right, d):
    if not (isinstance(d, float) and math.isfinite(d) and d > 0):
        return []
    return sorted(
        (a, b)
        for a, x1, y1 in left
        for b, x2, y2 in right
        if math.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2)) <= d
    )


def test_distance_join_boundaries(spark):
    pts = [(1, 0.0, 0.0), (2, 3.0, 4.0), (3, -1e-20, 0.0), (4, 1.0, 0.0), (5, 1.0, 0.0)]
    assert (1, 2) in _dist(spark, pts, pts, 5.0)
    assert (1, 2) not in _dist(spark, pts, pts, 4.999)
    assert (3, 4) in _dist(spark, pts, pts, 1.0)
    assert _dist(spark, pts, pts, 1.0) == _brute_dist(pts, pts, 1.0)
    for bad in (0.0, -1.0, float("nan")):
        assert _dist(spark, pts, pts, bad) == []


def test_distance_join_self_is_symmetric_and_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, round(rng.uniform(0, 1), 3), round(rng.uniform(0, 1), 3)) for i in range(250)]
    pts += [(900, 0.5, 0.5), (901, 0.5, 0.5)]
    for d in (0.01, 0.05, 0.3):
        got = _dist(spark, pts, pts, d)
        assert got == _brute_dist(pts, pts, d)
        assert sorted((b, a) for a, b in got) == got
    assert _dist(spark, pts, pts, 0.05, cell_size=0.013) == _brute_dist(pts, pts, 0.05)


def test_zone_counts_same_with_and_without_broadcast(spark):
    from hotgrid.operators.zones import count_in_zones

    rng = random.Random(11)
    # Made-up pickups: a tenth of them on one stand, as in a skewed feed.
    pts = [(rng.uniform(0, 4), rng.uniform(0, 4), i % 3) for i in range(400)] + [(1.5, 1.5, 1)] * 60
    points = spark.createDataFrame(pts, "x double, y double, day int")
    zones = spark.createDataFrame(
        [(1, "0,0,2,2"), (2, "0,0,2,2"), (3, "1.5,1.5,3,3"), (4, "2,0,0,2"), (5, "bad")], "zone_row long, rectangle string"
    )
    fast = sorted(map(tuple, count_in_zones(points, zones, ["day"]).collect()))
    shuffled = sorted(map(tuple, count_in_zones(points, zones, ["day"], broadcast_bytes=0).collect()))
    assert fast == shuffled
    inside = sum(1 for x, y, _ in pts if 0 <= x <= 2 and 0 <= y <= 2)
    assert sum(c for r, _, c in fast if r == "0,0,2,2") == 2 * inside
    assert all(r != "2,0,0,2" and r != "bad" for r, _, _ in fast)


def test_left_range_join_counts_per_point_across_levels(spark):
    rng = random.Random(21)
    points = [(i, rng.uniform(-10, 10), rng.uniform(-10, 10)) for i in range(200)] + [(900, 40.0, 40.0)]
    rects = [(j, *(lambda x, y: (x, y, x + 0.5, y + 0.5))(rng.uniform(-10, 10), rng.uniform(-10, 10))) for j in range(40)]
    rects += [(100, -50.0, -50.0, 20.0, 20.0)]
    p = spark.createDataFrame(points, "pid long, x double, y double")
    r = spark.createDataFrame(rects, "rid long, min_x double, min_y double, max_x double, max_y double")
    joined = range_join(p, r, cell_size=0.25, how="left")
    got = {row["pid"]: row["n"] for row in joined.groupBy("pid").agg(F.count("rid").alias("n")).collect()}
    want = {pid: sum(1 for _, a, b, c, d in rects if a <= x <= c and b <= y <= d) for pid, x, y in points}
    assert got == want
    assert got[900] == 0


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_no_broadcast_when_the_session_disables_it(spark, capsys):
    p = spark.createDataFrame([(1, 0.5, 0.5)], "pid long, x double, y double")
    r = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "rid long, min_x double, min_y double, max_x double, max_y double")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = range_join(p, r)
        assert "BroadcastHashJoin" not in _plan(joined, capsys)
        assert [(row["pid"], row["rid"]) for row in joined.collect()] == [(1, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in _plan(range_join(p, r), capsys)


@pytest.mark.parametrize("rows_together", [7, 200_000])
def test_totals_and_nearest_equal_the_listed_pairs(spark, rows_together):
    """A dense place and its surroundings: nothing is lost or counted twice, however buckets are cut and dealt."""
    rng = random.Random(3)
    places = {(round(rng.gauss(0, s), 2), round(rng.gauss(0, s), 2)) for s in (0.1, 1.0) for _ in range(150)} | {(1e300, -1e300)}
    rows = [(x, y, i % 4 + 1) for i, (x, y) in enumerate(sorted(places))]
    left = spark.createDataFrame(rows[::2], "left_x double, left_y double, left_rows long")
    right = spark.createDataFrame(rows[1::3] + rows[:1], "right_x double, right_y double, right_rows long")
    totals, nearest = {}, {}
    for a in rows[::2]:
        for b in rows[1::3] + rows[:1]:
            apart = math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))
            if apart <= 0.25:
                totals[a] = totals.get(a, 0) + b[2]
                nearest[a] = min(nearest.get(a, (math.inf,)), (apart, b[0], b[1]))
    found = distance_join(left, right, 0.25, keep="totals", rows_together=rows_together).collect()
    assert sorted(tuple(r) for r in found) == sorted((*a, n) for a, n in totals.items())
    found = distance_join(left, right, 0.25, keep="nearest", rows_together=rows_together).collect()
    assert sorted((r.left_x, r.left_y, r.left_rows, r.distance, r.right_x, r.right_y) for r in found) == sorted(
        (*a, *b) for a, b in nearest.items()
    )
