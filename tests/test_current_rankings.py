"""Rankings kept current by arrival date, and hot cells tested against random cells."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations, product

from pyspark.sql import functions as F

from hotgrid.functions.cells import Grid
from hotgrid.operators.hotcells import gi_star_full_grid, top_cells
from hotgrid.operators.permutations import permutation_test
from hotgrid.plans.bulletins import bulletins, hot_cell_bulletins, merge_arrivals
from hotgrid.plans.hotcells import grid_counts, hot_cell_analysis_full_grid

SMALL = Grid(x_range=(-7400, -7397), y_range=(4070, 4072), z_range=(1, 3))


def _trips(spark):
    rng, rows = random.Random(5), []
    days = [dt.datetime(2009, 1, d, 8) for d in (2, 3, 3, 5, 5, 5, 6, 9)]
    for i in range(160):
        x, y = -73.995 + 0.01 * rng.randint(-1, 3), 40.705 + 0.01 * min(rng.randint(0, 3), rng.randint(0, 3))
        rows.append((i, "f", i, rng.choice(days[1:-1]), f"v;2009-01-{rng.randint(1, 4):02d} 10:00:00;;1;2;({x:.6f},{y:.6f});;;"))
    rows += [(900, "f", 900, days[0], "junk"), (901, "f", 901, days[-1], ""), (902, "f", 902, None, rows[0][4]), rows[0]]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, received_at timestamp_ntz, line string")


def _rows(df):
    return sorted((*r[:-1], None if r[-1] is None else round(r[-1], 9)) for r in df.collect())


def test_each_date_ranks_as_a_full_run_does(spark, tmp_path):
    trips = _trips(spark).cache()
    arrived = trips.where("received_at is not null")
    dates = sorted(r[0] for r in arrived.select(F.to_date("received_at")).distinct().collect())
    want = []
    for date in dates[1:]:  # nothing valid arrived on the first date
        scores = gi_star_full_grid(spark, grid_counts(arrived.where(F.to_date("received_at") <= F.lit(date)), SMALL), SMALL)
        want += [(date, i, r.x, r.y, r.z, round(r.g_score, 9)) for i, r in enumerate(top_cells(scores, 9).collect(), 1)]
    together, daily = str(tmp_path / "together"), str(tmp_path / "daily")
    merge_arrivals(trips, together, SMALL)
    assert _rows(bulletins(spark, together, k=9, grid=SMALL)) == want
    for date in [dates[2], *dates]:  # in any order, and one date twice
        merge_arrivals(trips.where(F.to_date("received_at") == F.lit(date)), daily, SMALL)
    assert _rows(bulletins(spark, daily, k=9, grid=SMALL)) == want
    assert _rows(bulletins(spark, daily, since=dates[3], k=9, grid=SMALL)) == [r for r in want if r[0] >= dates[3]]


def test_no_arrivals_give_no_ranking(spark, tmp_path):
    merge_arrivals(_trips(spark).limit(0), str(tmp_path / "none"))
    assert bulletins(spark, str(tmp_path / "none")).count() == 0


def test_the_last_ranking_is_that_of_the_whole_table(spark, data_root):
    rows = hot_cell_bulletins(spark, f"{data_root}/sf0.001").cache()
    last = rows.where(F.col("as_of") == rows.agg(F.max("as_of")).first()[0]).drop("as_of", "rank")
    assert _rows(last) == _rows(hot_cell_analysis_full_grid(spark, f"{data_root}/sf0.001"))
    assert rows.groupBy("as_of").count().where("count != 50").count() == 0


def test_p_values_are_near_those_of_all_sets_of_cells(spark):
    grid, rng = Grid(x_range=(0, 1), y_range=(5, 7), z_range=(1, 3)), random.Random(2)
    held = {c: rng.choice([0, 0, 0, 1, 2, 40]) for c in product(range(2), range(5, 8), range(1, 4))}
    counts = spark.createDataFrame([(*c, n) for c, n in held.items() if n], "x int, y int, z int, points_in_cell long")
    rows = permutation_test(spark, counts, 7, grid).collect()
    exact = {w: Counter(map(sum, combinations(held.values(), w))) for w in {r.w for r in rows}}
    assert len(rows) == grid.cells and len(exact) > 1
    for r in rows:
        near = [n for c, n in held.items() if all(abs(a - b) <= 1 for a, b in zip(c, r[:3], strict=True))]
        p = sum(n for s, n in exact[r.w].items() if s >= r.sum_wx) / sum(exact[r.w].values())
        assert (r.w, r.sum_wx) == (len(near), sum(near)) and abs(r.p_value - p) < 0.01 and 0 < r.p_value <= 1
    again = permutation_test(spark, counts.orderBy("points_in_cell").repartition(5), 7, grid).collect()
    assert sorted(again) == sorted(rows) != sorted(permutation_test(spark, counts, 8, grid).collect())
