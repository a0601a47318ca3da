"""Hand-sized edge cases of hot zones and hot cells, on made-up rows."""

from hotgrid.functions.cells import NYC_GRID
from hotgrid.operators.hotcells import assign_cells, cell_counts, clip_cells
from hotgrid.operators.trips import valid_pickups
from hotgrid.plans.hotzones import hot_zones


def _trips(spark, records):
    # Made-up trip records in the feed's layout: only fields 1 and 5 matter.
    lines = [f"V;{t};d;1;1.0;({x},{y});(0,0);CASH;1.0" for t, x, y in records]
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def _zones(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "zone_row long, rectangle string")


def test_zone_texts_are_identities(spark):
    trips = _trips(spark, [("2009-01-15 10:00:00", 1, 1)])
    zones = _zones(spark, ["0,0,2,2", "0.0,0,2,2", "0,0,2,2", "5,5,6,6", "0,2,2,0"])
    got = sorted(map(tuple, hot_zones(trips, zones).collect()))
    assert got == [("0,0,2,2", 2), ("0.0,0,2,2", 1)]


def test_border_points_count_in_every_touching_zone(spark):
    trips = _trips(spark, [("2009-01-15 10:00:00", 2, 1), ("2009-01-15 10:00:00", 2, 2)])
    zones = _zones(spark, ["0,0,2,2", "2,0,4,2", "2,2,2,2"])
    got = dict(map(tuple, hot_zones(trips, zones).collect()))
    assert got == {"0,0,2,2": 2, "2,0,4,2": 2, "2,2,2,2": 1}


def test_months_fold_and_top_row_is_kept(spark):
    trips = _trips(spark, [
        ("2009-01-15 10:00:00", -73.985, 40.755),
        ("2009-02-15 11:00:00", -73.985, 40.755),
        ("2009-01-15 10:00:00", -73.985, 40.905),
        ("2009-01-15 10:00:00", -73.985, 40.915),
        ("2009-01-15 10:00:00", -73.93, 40.51),
    ])
    cells = clip_cells(assign_cells(valid_pickups(trips).select("pickup_time", "x", "y"), NYC_GRID), NYC_GRID)
    counts = {(r["x"], r["y"], r["z"]): r["points_in_cell"] for r in cell_counts(cells).collect()}
    assert counts == {(-7399, 4075, 15): 2, (-7399, 4090, 15): 1, (-7394, 4050, 15): 1}
