"""Both Getis-Ord statistics on a hand-sized grid of 48 cells."""

import pyarrow.parquet as pq
import pytest

from hotgrid.functions.cells import Grid
from hotgrid.operators.hotcells import (
    cell_moments,
    cell_moments_full_grid,
    gi_star_as_coded,
    gi_star_full_grid,
    grid_cells,
    grid_neighbor_counts,
    neighborhood_sums,
    top_cells,
)
from hotgrid.plans.hotcells import pickup_cell_counts

GRID = Grid(x_range=(0, 3), y_range=(0, 3), z_range=(1, 3))
COUNTS = [(0, 0, 1, 1), (1, 1, 2, 5), (2, 1, 2, 3), (3, 3, 3, 2)]


@pytest.fixture()
def counts(spark):
    return spark.createDataFrame(COUNTS, "x int, y int, z int, points_in_cell long")


def test_moments(counts):
    row = cell_moments(counts).first()
    assert row["cells"] == 4 and row["mean"] == pytest.approx(2.75)
    assert row["std_dev"] == pytest.approx(1.707825, abs=1e-6)
    full = cell_moments_full_grid(counts, GRID).first()
    assert full["total"] == 11
    assert full["mean"] == pytest.approx(0.229167, abs=1e-6)
    assert full["std_dev"] == pytest.approx(0.871770, abs=1e-6)


def test_neighbourhood_sums(counts):
    sums = {(r["x"], r["y"], r["z"]): (r["w"], r["sum_wx"]) for r in neighborhood_sums(counts).collect()}
    assert sums == {(0, 0, 1): (2, 6), (1, 1, 2): (3, 9), (2, 1, 2): (2, 8), (3, 3, 3): (1, 2)}


def test_scores_as_coded(counts):
    scores = {(r["x"], r["y"], r["z"]): r["g_score"] for r in gi_star_as_coded(counts, GRID).collect()}
    want = {(0, 0, 1): 0.209258, (1, 1, 2): 0.259119, (2, 1, 2): 1.046289, (3, 3, 3): -0.439155}
    assert scores.keys() == want.keys()
    for k, v in want.items():
        assert scores[k] == pytest.approx(v, abs=1e-6)
    top = top_cells(gi_star_as_coded(counts, GRID), 1).first()
    assert (top["x"], top["y"], top["z"]) == (2, 1, 2)


def test_scores_full_grid(spark, counts):
    scores = {(r["x"], r["y"], r["z"]): r["g_score"] for r in gi_star_full_grid(spark, counts, GRID).collect()}
    assert len(scores) == 48
    want = {(0, 0, 1): 1.831727, (1, 1, 2): 0.928855, (2, 1, 2): 0.598596, (3, 3, 3): 0.073269}
    for k, v in want.items():
        assert scores[k] == pytest.approx(v, abs=1e-6)
    top = top_cells(gi_star_full_grid(spark, counts, GRID), 1).first()
    assert (top["x"], top["y"], top["z"]) == (1, 0, 1)
    assert top["g_score"] == pytest.approx(2.364750, abs=1e-6)


def test_edge_cases(spark):
    none = spark.createDataFrame([], "x int, y int, z int, points_in_cell long")
    assert gi_star_as_coded(none, GRID).count() == 0
    one = spark.createDataFrame([(1, 1, 1, 4)], "x int, y int, z int, points_in_cell long")
    assert [r["g_score"] for r in gi_star_as_coded(one, GRID).collect()] == [None]
    moments = cell_moments_full_grid(none, GRID).first()
    assert (moments["total"], moments["mean"], moments["std_dev"]) == (0, 0.0, 0.0)


def test_grid_neighbour_counts(spark):
    cells = grid_neighbor_counts(grid_cells(spark, GRID), GRID)
    n = {(r["x"], r["y"], r["z"]): r["neighbors"] for r in cells.collect()}
    assert n[(0, 0, 1)] == 7 and n[(1, 1, 2)] == 26 and n[(0, 1, 2)] == 17 and n[(0, 0, 2)] == 11


def test_written_cells_are_in_order(spark, data_root, tmp_path):
    returned = pickup_cell_counts(spark, f"{data_root}/sf0.001", str(tmp_path / "cells")).count()
    files = [pq.read_table(f, partitioning=None) for f in sorted((tmp_path / "cells").glob("*.parquet"))]
    cells = [(r["z"], r["y"], r["x"]) for table in files for r in table.to_pylist()]
    assert cells == sorted(cells) and len(cells) == returned > 0
