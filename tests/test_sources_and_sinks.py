"""Text readers and CSV writers, checked by round trips through fresh folders."""

from pyspark.sql import functions as F

from hotgrid.plans.hotzones import write_hot_zones
from hotgrid.sources.sinks import count_report, write_count_report
from hotgrid.sources.text import read_point_file, read_rectangle_file, read_trip_file
from hotgrid.operators.trips import parse_trip_lines


def test_point_and_rectangle_files(spark, tmp_path):
    (tmp_path / "points.csv").write_text("-88.1,32.2\nabc,def\n-88.1,32.2,15\n\n")
    (tmp_path / "rects.csv").write_text("0,0,2,2\n2,2,0,0\n0,2,2,0\n")
    points = read_point_file(spark, str(tmp_path / "points.csv")).orderBy("point_id").collect()
    assert [(r["x"], r["y"]) for r in points] == [(-88.1, 32.2), (None, None), (-88.1, 32.2), (None, None)]
    rects = read_rectangle_file(spark, str(tmp_path / "rects.csv")).orderBy("area_id").collect()
    assert [r["min_x"] for r in rects] == [0.0, 0.0, None]


def test_trip_file(spark, tmp_path):
    # A made-up trip record in the feed's layout, and a header line.
    (tmp_path / "trips.csv").write_text(
        "vendor;pickup;drop;n;miles;start;end;pay;total\n"
        "VTS;2009-01-15 18:30:00;x;1;2.0;(-73.985000,40.755000);(1,2);CASH;9.1\n"
    )
    rows = parse_trip_lines(read_trip_file(spark, str(tmp_path / "trips.csv"))).orderBy("line_id").collect()
    assert [r["status"] for r in rows] == ["bad_time", "ok"]


def test_hot_zone_csv_is_quoted_and_ordered(spark, tmp_path):
    counts = spark.createDataFrame([("-73.7,40.1,-73.6,40.2", 3), ("-74.1,40.1,-74.0,40.2", 5)], "rectangle string, count long")
    out = str(tmp_path / "zones")
    write_hot_zones(counts, out)
    files = [p for p in (tmp_path / "zones").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    assert files[0].read_text().splitlines() == ['"-73.7,40.1,-73.6,40.2",3', '"-74.1,40.1,-74.0,40.2",5']


def test_count_report(spark, tmp_path):
    report = count_report("rangequery", spark.range(7))
    assert [tuple(r) for r in report.orderBy("line").collect()] == [(1, "rangequery"), (2, "7")]
    out = str(tmp_path / "report")
    write_count_report(report, out)
    write_count_report(count_report("rangequery", spark.range(3).where(F.col("id") > 5)), out)
    files = [p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-")]
    assert files[0].read_text().splitlines() == ["rangequery", "0"]


def test_hot_cell_csv_with_and_without_score(spark, tmp_path):
    from hotgrid.plans.hotcells import write_hot_cells

    cells = spark.createDataFrame([(1, 2, 3, 0.5), (4, 5, 6, 2.5), (7, 8, 9, None)], "x int, y int, z int, g_score double")
    for with_score, want in ((True, ["4,5,6,2.5", "1,2,3,0.5", "7,8,9,"]), (False, ["4,5,6", "1,2,3", "7,8,9"])):
        out = tmp_path / f"cells-{with_score}"
        write_hot_cells(cells, str(out), with_score=with_score)
        files = [p for p in out.iterdir() if p.name.startswith("part-")]
        assert files[0].read_text().splitlines() == want


def test_zone_texts_keep_their_spaces(spark, tmp_path):
    from hotgrid.plans.hotzones import read_hot_zones, write_hot_zones

    texts = [" 0,0,2,2", "0,0,2,2", "0,0,2,2 "]
    zones = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "rectangle string, count long")
    write_hot_zones(zones, str(tmp_path / "zones"))
    assert [r["rectangle"] for r in read_hot_zones(spark, str(tmp_path / "zones")).collect()] == texts
