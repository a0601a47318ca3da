"""Stored points, cumulative counts and false-discovery control against brute force."""

import random
from itertools import product
from math import erfc, sqrt

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.cells import Grid
from hotgrid.operators.cumulative import block_totals, cumulative_counts
from hotgrid.operators.discoveries import false_discovery_cells
from hotgrid.operators.point_store import files_near, points_in_boxes, write_points
from hotgrid.plans.hotcells import cumulative_cell_counts
from hotgrid.plans.hotcells_sql import CUMULATIVE_CELL_COUNTS_SQL
from hotgrid.plans.stored_points import stored_point_queries
from hotgrid.plans.tasks import spatial_task_run
from tests.conftest import assert_same_rows, duck_for

BOX = "min_x double, min_y double, max_x double, max_y double"


def test_a_small_window_reads_few_files(spark, tmp_path):
    rng = random.Random(4)
    points = [(i, rng.gauss(-97, 3), rng.gauss(35, 2)) for i in range(4000)] + [(i, -90.0, 30.0) for i in range(4000, 5000)]
    points += [(5000, 1e7, -1e300), (5001, None, 2.0)]
    store = write_points(spark.createDataFrame(points, "id long, x double, y double"), str(tmp_path / "a store"), "id")
    assert store.points(spark).count() == store.directory(spark).agg(F.sum("rows")).first()[0] == 5001
    files = store.directory(spark).count()
    corners = [(rng.gauss(-97, 3), rng.gauss(35, 2)) for _ in range(8)]
    small = [(x, y, x + 0.1, y + 0.1) for x, y in corners]
    read = []
    for box in [*small, (-90.0, 30.0, -90.0, 30.0), (-1e308, -1e308, 1e308, 1e308), (50.0, 0.0, 51.0, 1.0)]:
        boxes = spark.createDataFrame([box], BOX)
        read.append(len(files_near(spark, store, boxes)))
        want = sorted(i for i, x, y in points if x is not None and box[0] <= x <= box[2] and box[1] <= y <= box[3])
        assert sorted(r.id for r in points_in_boxes(spark, store, boxes).collect()) == want
    assert sum(read[: len(small)]) < 0.05 * files * len(small)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_answers_are_as_many_as_those_from_the_texts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = stored_point_queries(spark, data_dir)
    assert rows.count() == rows.select("task_id", "point_id").distinct().count()
    got = {r.task_id: r["count"] for r in rows.groupBy("task_id").count().collect()}
    asked = spatial_task_run(spark, data_dir).where("lower(task) in ('rangequery', 'distancequery')").collect()
    assert got == {r.task_id: r.result_count for r in asked if r.result_count}


def test_cumulative_counts_match_sql(spark, data_root):
    assert_same_rows(cumulative_cell_counts(spark, f"{data_root}/odd"), duck_for(f"{data_root}/odd"), CUMULATIVE_CELL_COUNTS_SQL)


def test_any_block_follows_from_its_corners(spark):
    rng, grid = random.Random(1), Grid(x_range=(-3, 2), y_range=(4, 8), z_range=(1, 4))
    held = {cell: rng.randint(1, 9) for cell in product(range(-3, 3), range(4, 9), range(1, 5)) if rng.random() < 0.4}
    counts = spark.createDataFrame([(*c, n) for c, n in held.items()], "x int, y int, z int, points_in_cell long")
    blocks = [tuple(rng.randint(lo - 1, hi + 1) for lo, hi in ((-3, 2), (-3, 2), (4, 8), (4, 8), (1, 4), (1, 4))) for _ in range(60)]
    blocks += [blocks[0], (-99, 99, -99, 99, -99, 99)]
    asked = spark.createDataFrame(blocks, "low_x int, high_x int, low_y int, high_y int, low_z int, high_z int")
    cumulative = cumulative_counts(spark, counts, grid)
    assert cumulative.count() == grid.cells

    def total(b):
        return sum(n for (x, y, z), n in held.items() if b[0] <= x <= b[1] and b[2] <= y <= b[3] and b[4] <= z <= b[5])

    assert sorted(map(tuple, block_totals(cumulative, asked, grid).collect())) == sorted((*b, total(b)) for b in blocks)


def test_discoveries_match_the_ordered_procedure(spark):
    rng = random.Random(8)
    scores = [rng.gauss(0, 1) for _ in range(900)] + [rng.gauss(3.5, 1) for _ in range(60)] + [4.0, 4.0, -4.0, -6.0, 40.0, None]
    table = spark.createDataFrame(list(enumerate(scores)), "cell int, g_score double")
    tested = sorted(erfc(abs(g) / sqrt(2)) for g in scores if g is not None)
    sizes = []
    for share in (0.2, 0.05, 0.001, 1e-200):
        qualified = [p for rank, p in enumerate(tested, 1) if p <= rank * share / len(tested)]
        want = [i for i, g in enumerate(scores) if g is not None and g > 0 and qualified and erfc(g / sqrt(2)) <= qualified[-1]]
        assert sorted(r.cell for r in false_discovery_cells(table, share).collect()) == want
        sizes.append(len(want))
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[2] > 0
    assert false_discovery_cells(table.where("g_score is null")).count() == 0
