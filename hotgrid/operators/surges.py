"""Surges: the block of cells that most exceeds what its place and its days explain.

This is a space-time scan statistic. Each block of up to `MAX_SIDE` squares a side and
`MAX_DAYS` days is compared with the points expected there if the days were alike at every
place: (points of its squares on all days) x (points of its days in all squares) / all points.
The block with the highest log-likelihood ratio is the surge.

All blocks of one width are scanned by one task per group, over cumulative counts. It reads
at most one row per grid cell, however many points there are.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid

MAX_SIDE = 10
MAX_DAYS = 7

BOUNDS = ("x_from", "y_from", "z_from", "x_to", "y_to", "z_to")


def _totals(cumulative: np.ndarray, *sides: int) -> np.ndarray:
    """The sum of every block with these sides, from sums that start with a zero along each axis."""
    for axis, side in enumerate(sides):
        upper = np.arange(side, cumulative.shape[axis])
        cumulative = cumulative.take(upper, axis) - cumulative.take(upper - side, axis)
    return cumulative


def _cumulative(counts: np.ndarray) -> np.ndarray:
    for axis in range(counts.ndim):
        counts = counts.cumsum(axis)
    return np.pad(counts, [(1, 0)] * counts.ndim)


def likelihood_ratio(c: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """The log-likelihood ratio of `c` points where `expected` were due; 0 unless there are more than that."""
    ratio = np.zeros(c.shape)
    more = c > expected
    c, expected = c[more].astype(float), expected[more]
    rest = total - c
    outside = np.where(rest > 0, rest * np.log(np.where(rest > 0, rest, 1) / (total - expected)), 0.0)
    ratio[more] = c * np.log(c / expected) + outside
    return ratio


def surges(counts: DataFrame, by: str, grid: Grid = NYC_GRID, max_side: int = MAX_SIDE, max_days: int = MAX_DAYS) -> DataFrame:
    """The strongest surge of each group of `counts` (`by`, x, y, z, points_in_cell), which must be clipped to the grid.

    Returns `by`, the inclusive bounds, `pickups`, `expected` and `llr`. Among equals, the block of fewest cells
    wins, then the one that starts first by x, y and z. A group in which no block exceeds its expectation has no row.
    """
    origin = [r[0] for r in (grid.x_range, grid.y_range, grid.z_range)]
    columns = [by, "llr", "cells", *BOUNDS, "pickups", "expected"]

    def scan(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cube = np.zeros(grid.shape, dtype=np.int64)
        cube[tuple(cells[a].to_numpy() - o for a, o in zip("xyz", origin, strict=True))] = cells["points_in_cell"]
        total, width = int(cube.sum()), key[1]
        everywhere, always, blocks = _cumulative(cube.sum((0, 1))), _cumulative(cube.sum(2)), _cumulative(cube)
        found = []
        for height, days in product(range(1, min(max_side, grid.shape[1]) + 1), range(1, min(max_days, grid.shape[2]) + 1)):
            held = _totals(blocks, width, height, days)
            expected = _totals(always, width, height)[:, :, None].astype(float) * _totals(everywhere, days) / total
            ratio = likelihood_ratio(held, expected, total)
            at = np.unravel_index(ratio.argmax(), ratio.shape)  # the first of equals
            if held[at] > expected[at]:
                low = [int(i) + o for i, o in zip(at, origin, strict=True)]
                high = [i + side - 1 for i, side in zip(low, (width, height, days), strict=True)]
                found.append((key[0], ratio[at], width * height * days, *low, *high, held[at], expected[at]))
        return pd.DataFrame(found, columns=columns)

    widths = F.explode(F.sequence(F.lit(1), F.lit(min(max_side, grid.shape[0])))).alias("width")
    schema = f"{by} string, llr double, cells long, {', '.join(f'{b} int' for b in BOUNDS)}, pickups long, expected double"
    scanned = counts.select(by, "x", "y", "z", "points_in_cell", widths).groupBy(by, "width").applyInPandas(scan, schema)
    order = F.struct(-F.col("llr"), "cells", *BOUNDS)
    best = scanned.groupBy(by).agg(F.min_by(F.struct(*columns[1:]), order).alias("best")).select(by, "best.*")
    return best.select(by, "x_from", "x_to", "y_from", "y_to", "z_from", "z_to", "pickups", "expected", "llr")
