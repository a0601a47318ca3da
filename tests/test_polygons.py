"""Points in polygons with holes against a test of each point with exact fractions."""

from fractions import Fraction
from itertools import product

from hotgrid.operators.polygons import count_in_polygons

ZONES = "zone int, border array<struct<x: bigint, y: bigint>>, holes array<array<struct<x: bigint, y: bigint>>>"
STAR = [(0, 0), (6, 5), (12, 0), (9, 7), (12, 12), (6, 9), (0, 12), (3, 6)]


def ring_state(ring, x, y):
    """'on', 'in' or 'out'."""
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if ay == by == y and min(ax, bx) <= x <= max(ax, bx):
            return "on"
        if ay != by and min(ay, by) <= y <= max(ay, by):
            at = ax + Fraction((y - ay) * (bx - ax), by - ay)
            if at == x:
                return "on"
            inside ^= at > x and y < max(ay, by)
    return "in" if inside else "out"


def test_counts_match_exact_fractions(spark):
    holes = [[(5, 6), (7, 6), (6, 8)], [(2, 2), (3, 3), (2, 3)]]
    zones = [(1, STAR, holes), (2, STAR[::-1], None), (3, [(20, 20), (30, 20), (25, 30)], []), (4, [], []), (5, [(4, 4), (8, 4), (8, 8), (4, 8)], [])]
    points = [(x, y) for x, y in product(range(-1, 14), repeat=2)] + [(6, 6)] * 50 + [(None, 3)]
    got = count_in_polygons(spark.createDataFrame(points, "x long, y long"), spark.createDataFrame(zones, ZONES), "zone")

    def held(border, holes, x, y):
        return x is not None and ring_state(border, x, y) != "out" and all(ring_state(h, x, y) != "in" for h in holes or [])

    want = {zone: sum(held(border, holes, *p) for p in points) for zone, border, holes in zones}
    assert {r.zone: r.pickups for r in got.collect()} == want
    assert want[1] < want[2] and want[3] == want[4] == 0
