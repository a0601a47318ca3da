"""Text parsing rules, on small made-up rows that include the odd cases."""

import datetime as dt

from pyspark.sql import functions as F

from hotgrid.functions.parsing import with_point, with_rectangle_box, with_rectangle_parse
from hotgrid.operators.trips import parse_trip_lines


def _points(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, point string")
    return {r["id"]: (r["x"], r["y"]) for r in with_point(df, "point").collect()}


def test_point_texts(spark):
    texts = [" -88.1, 32.2 ", "-88.1,32.2,15", "-88.1;32.2", "NaN,32.2", "", None, "abc,def", "-88.1",
             "-88.1,32.2,", "1e3,+2", "1.5d,2", "Infinity,1", "1e999,1", ".5,5."]
    got = _points(spark, texts)
    assert got[0] == (-88.1, 32.2)
    assert got[1] == (-88.1, 32.2)
    for i in (2, 3, 4, 5, 6, 7, 10, 11, 12):
        assert got[i] == (None, None), texts[i]
    assert got[8] == (-88.1, 32.2)
    assert got[9] == (1000.0, 2.0)
    assert got[13] == (0.5, 5.0)


def test_rectangle_boxes(spark):
    texts = ["0,0,2,2", "2,2,0,0", "0,2,2,0", "1,1,1,1", "0,0,NaN,2", "0,0,2", "a,b,c,d", "1,0,1,5", "1,5,1,0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, rectangle string")
    boxes = {r["id"]: tuple(r[c] for c in ("min_x", "min_y", "max_x", "max_y"))
             for r in with_rectangle_box(df, "rectangle").collect()}
    assert boxes[0] == (0, 0, 2, 2)
    assert boxes[1] == (0, 0, 2, 2)
    assert boxes[2] == (None,) * 4
    assert boxes[3] == (1, 1, 1, 1)
    assert boxes[4] == (None,) * 4 and boxes[5] == (None,) * 4 and boxes[6] == (None,) * 4
    # One degenerate axis: both corner orders name the same segment.
    assert boxes[7] == (1, 0, 1, 5) and boxes[8] == (1, 0, 1, 5)
    normalized = {r["id"]: r["min_x"] for r in with_rectangle_box(df, "rectangle", normalize=True).collect()}
    assert normalized[2] == 0
    status = {r["id"]: r["status"] for r in with_rectangle_parse(df, "rectangle").collect()}
    assert status[2] == "mixed" and status[4] == "invalid" and status[0] == "ok" and status[8] == "ok"


def test_trip_line_status(spark):
    # Made-up trip records in the feed's layout.
    lines = [
        "VTS;2009-01-15 18:30:00;x;1;2.0;(-73.985000,40.755000);(1,2);CASH;9.1",
        "",
        "   ",
        "a;b;c",
        "vendor;Trip_Pickup_DateTime;drop;p;m;Start_Lon;e;f;g",
        "VTS;2009-02-30 01:00:00;x;1;2;(-73.9,40.7);y;z;w",
        "VTS;0000-00-00 00:00:00;x;1;2;(-73.9,40.7);y;z;w",
        "VTS;2009-01-05 24:00:00;x;1;2;(-73.9,40.7);y;z;w",
        "VTS;2009-01-05 13:00:00;x;1;2;(abc,def);y;z;w",
        "VTS;2009-01-05 13:00:00;x;1;2;( -73.9, 40.7 );y;z;w",
        "VTS;2009-01-05 13:00:00;x;1;2;(-73.9,40.7,0.0);y;z;w",
        "VTS;2009-01-05 13:00:00;x;1;2;(-73.9 40.7);y;z;w",
        "VTS;2009-01-05 13:00:00;x;1;2;(NaN,40.75);y;z;w",
        "VTS;NULL;x;1;2;(-73.9,40.7);y;z;w",
        "VTS;0000-01-01 00:00:00;x;1;2;(-73.9,40.7);y;z;w",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id int, line string")
    rows = {r["line_id"]: r for r in parse_trip_lines(df).collect()}
    assert rows[0]["status"] == "ok"
    assert rows[0]["pickup_time"] == dt.datetime(2009, 1, 15, 18, 30)
    assert (rows[0]["x"], rows[0]["y"]) == (-73.985, 40.755)
    assert [rows[i]["status"] for i in (1, 2, 3, 4)] == ["empty", "empty", "short", "bad_time"]
    assert [rows[i]["status"] for i in (5, 6, 7, 13, 14)] == ["bad_time"] * 5
    assert [rows[i]["status"] for i in (8, 11, 12)] == ["bad_point"] * 3
    assert rows[9]["status"] == "ok" and rows[9]["x"] == -73.9
    assert rows[10]["status"] == "ok"


def test_cell_index_uses_double_division(spark):
    from hotgrid.functions.cells import cell_index

    df = spark.createDataFrame([(-73.93, 40.51)], "x double, y double")
    row = df.select(cell_index(F.col("x"), 0.01).alias("cx"), cell_index(F.col("y"), 0.01).alias("cy")).first()
    assert (row["cx"], row["cy"]) == (-7394, 4050)


def test_character_check_accepts_exactly_the_number_pattern(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from hotgrid.functions.parsing import NUMBER_PATTERN, finite_number

    texts = st.text(alphabet="0123456789.+-eEdNaIfx ", min_size=0, max_size=8)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(texts, min_size=50, max_size=200))
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
        staged = with_point(df.withColumn("p", F.concat(F.col("t"), F.lit(",0"))), "p")
        got = {r["i"]: r["x"] for r in staged.collect()}
        for i, t in enumerate(batch):
            trimmed = t.strip(" ")
            expected = re.match(NUMBER_PATTERN, trimmed) is not None
            if expected:
                try:
                    expected = abs(float(trimmed)) < float("inf")
                except ValueError:
                    expected = False
            assert (got[i] is not None) == expected, repr(t)

    check()
    assert finite_number(F.lit("1.5")) is not None


def test_far_out_points_do_not_fail_cell_assignment(spark):
    from hotgrid.functions.cells import NYC_GRID
    from hotgrid.operators.hotcells import assign_cells, cell_counts, clip_cells

    # Made-up pickups: one regular, one with a longitude far beyond any real one.
    df = spark.createDataFrame(
        [(1, -73.985, 40.755, "2009-01-15 10:00:00"), (2, 1e12, 40.755, "2009-01-15 10:00:00")],
        "line_id long, x double, y double, t string",
    ).selectExpr("line_id", "x", "y", "CAST(t AS TIMESTAMP_NTZ) AS pickup_time")
    cells = {r["line_id"]: r["x"] for r in assign_cells(df, NYC_GRID).collect()}
    assert cells == {1: -7399, 2: None}
    assert [tuple(r) for r in cell_counts(clip_cells(assign_cells(df, NYC_GRID))).collect()] == [(-7399, 4075, 15, 1)]
