"""Surges and density clusters against exhaustive search."""

import random
from collections import Counter
from itertools import product
from math import log, sqrt

import pytest

from hotgrid.functions.cells import Grid
from hotgrid.operators.density import density_clusters
from hotgrid.operators.surges import surges


def _best_block(held, grid, max_side, max_days):
    ranges, total, found = (grid.x_range, grid.y_range, grid.z_range), sum(held.values()), []
    spans = [
        [(a, b) for a in range(lo, hi + 1) for b in range(a, min(hi, a + most - 1) + 1)]
        for (lo, hi), most in zip(ranges, (max_side, max_side, max_days), strict=True)
    ]
    for (x1, x2), (y1, y2), (z1, z2) in product(*spans):
        place = {c: n for c, n in held.items() if x1 <= c[0] <= x2 and y1 <= c[1] <= y2}
        c = sum(n for k, n in place.items() if z1 <= k[2] <= z2)
        e = sum(place.values()) * sum(n for k, n in held.items() if z1 <= k[2] <= z2) / total
        if c > e:
            llr = c * log(c / e) + ((total - c) * log((total - c) / (total - e)) if total > c else 0)
            cells = (x2 - x1 + 1) * (y2 - y1 + 1) * (z2 - z1 + 1)
            found.append((-round(llr, 9), cells, x1, y1, z1, x2, y2, z2, c, round(e, 9)))
    return min(found, default=None)


def test_the_surge_is_that_of_an_exhaustive_search(spark):
    rng, grid = random.Random(3), Grid(x_range=(-3, 1), y_range=(7, 10), z_range=(1, 5))
    months, rows = {}, []
    for month in range(6):
        held = {c: rng.randint(1, 4) for c in product(range(-3, 2), range(7, 11), range(1, 6)) if rng.random() < 0.3}
        months[f"2009-0{month}"] = held if month else {(0, 8, 2): 5}  # one cell alone never exceeds its expectation
    months["tied"] = {(-3, 7, 1): 2, (1, 10, 5): 2}
    for month, held in months.items():
        rows += [(month, *c, n) for c, n in held.items()]
    counts = spark.createDataFrame(rows, "month string, x int, y int, z int, points_in_cell long")
    got = {
        r.month: (-round(r.llr, 9), (r.x_to - r.x_from + 1) * (r.y_to - r.y_from + 1) * (r.z_to - r.z_from + 1),
                  r.x_from, r.y_from, r.z_from, r.x_to, r.y_to, r.z_to, r.pickups, round(r.expected, 9))
        for r in surges(counts, "month", grid, 3, 2).collect()
    }
    want = {m: _best_block(held, grid, 3, 2) for m, held in months.items()}
    assert got == {m: b for m, b in want.items() if b} and "2009-00" not in got
    assert surges(counts.limit(0), "month", grid).count() == 0


def _clusters(points, d, share):
    held = Counter(points)
    near = {a: [b for b in held if sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) <= d] for a in held}
    core = {a for a in held if sum(held[b] for b in near[a]) >= share * len(points)}
    label = {}
    for start in sorted(core):
        todo = [] if start in label else [start]
        while todo:
            a = todo.pop()
            if a not in label:
                label[a] = start
                todo += [b for b in near[a] if b in core]
    rows = []
    for a, n in held.items():
        reach = [(sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2), b) for b in near[a] if b in core]
        kind = "core" if a in core else "border" if reach else "noise"
        rows.append((*a, n, kind, *(label[a] if a in core else label[min(reach)[1]] if reach else (None, None))))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("share", [0.012, 0.03, 2.0])
def test_density_clusters_match_brute_force(spark, share):
    rng = random.Random(9)
    points = [(rng.randint(-40, 40) / 4, rng.randint(-12, 12) / 4) for _ in range(500)]
    points += [(round(rng.gauss(4, 0.8), 2) + 0.0, round(rng.gauss(0, 0.8), 2) + 0.0) for _ in range(300)]  # no -0.0
    points += [(-8.0, 9.0)] * 60 + [(-7.0, 9.0), (-7.5, 8.5), (5000.0, -7.0)] + [(1e100, 2.0)] * 40
    table = spark.createDataFrame([*points, (None, 1.0)], "x double, y double")
    got = density_clusters(table, 1.0, share).collect()
    want = _clusters(points, 1.0, share)
    assert sorted(map(tuple, got), key=repr) == want
    assert share > 1 or {r[3] for r in want} == {"core", "border", "noise"}


def test_no_points_give_no_clusters(spark):
    assert density_clusters(spark.createDataFrame([], "x double, y double"), 1.0, 0.1).count() == 0
