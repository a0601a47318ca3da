"""What lies within a distance of each location, without listing the pairs.

The locations of a grid bucket are cut into narrow columns and sorted by y in each.
Of a column, those surely within the distance are one run, whose total is the
difference of two running sums. Only the few near the rim are looked at one by one.
A nearest location is found alike: the next ones by y in each column bound how far
it can be, and only locations within that bound are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BUCKET = ["bx", "by", "left_part", "right_part"]
SLACK = 1e-9  # relative; what is this near the limit gets the exact test
LOOKED_AT = 1 << 21  # locations tested at once
SEARCHED = 1 << 16


class _Columns:
    """Locations `x, y, weight` of many buckets, cut into columns along x and sorted by y within each."""

    def __init__(self, bucket: np.ndarray, buckets: int, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
        held = np.bincount(bucket, minlength=buckets)
        self.columns = np.where(held > 0, np.clip(np.sqrt(held / 12), 1, 256).astype(np.int64), 0)
        self.first = np.cumsum(self.columns) - self.columns
        low, high = np.full(buckets, np.inf), np.full(buckets, -np.inf)
        np.minimum.at(low, bucket, x)
        np.maximum.at(high, bucket, x)
        share = np.nan_to_num((x - low[bucket]) / (high[bucket] - low[bucket]))
        column = self.first[bucket] + np.minimum((share * self.columns[bucket]).astype(np.int64), self.columns[bucket] - 1)
        order = np.lexsort((y, column))
        column, self.x, self.y = column[order], x[order], y[order]
        self.before = np.concatenate([[0], np.cumsum(weight[order])])
        self.weight = weight[order]
        total = int(self.columns.sum())
        self.low, self.high = np.full(total, np.inf), np.full(total, -np.inf)
        np.minimum.at(self.low, column, self.x)
        np.maximum.at(self.high, column, self.x)
        self.start = np.searchsorted(column, np.arange(total + 1))
        self.heights = np.sort(y)
        self.key = column * (len(y) + 1) + np.searchsorted(self.heights, self.y)

    def place(self, column: np.ndarray, y: np.ndarray, side: str = "left") -> np.ndarray:
        """Where `y` belongs among the sorted locations of each column."""
        return np.searchsorted(self.key, column * (len(self.y) + 1) + np.searchsorted(self.heights, y, side))

    def each(self, bucket: np.ndarray, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For the n-th column of all buckets in turn: rows that have one, the column, its least and greatest distance in x."""
        for n in range(int(self.columns[bucket].max(initial=0))):
            rows = np.flatnonzero(self.columns[bucket] > n)
            column = self.first[bucket[rows]] + n
            below, above = self.low[column] - x[rows], x[rows] - self.high[column]
            filled = self.start[column] < self.start[column + 1]
            near, far = np.maximum(np.maximum(below, above), 0), np.maximum(np.abs(below), np.abs(above))
            yield rows[filled], column[filled], near[filled], far[filled]


def _runs(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every place from `start` to `end` with its row, some million at a time."""
    some = end > start
    rows, start, count = rows[some], start[some], (end - start)[some]
    ends = np.cumsum(count)
    last = 0
    while last < len(rows):
        first, looked = last, ends[last - 1] if last else 0
        last = max(int(np.searchsorted(ends, looked + LOOKED_AT)), first + 1)
        run = slice(first, last)
        steps = np.arange(ends[last - 1] - looked) + np.repeat(start[run] - (ends - count)[run] + looked, count[run])
        yield np.repeat(rows[run], count[run]), steps


def _half_chord(radius: np.ndarray | float, dx: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(radius - dx, 0)) * np.sqrt(radius + dx)


def _totals(known: _Columns, bucket: np.ndarray, x: np.ndarray, y: np.ndarray, distance: float) -> np.ndarray:
    total = np.zeros(len(x), dtype=np.int64)
    rounding = 4 * np.spacing(np.abs(y) + distance)
    for rows, column, near, far in known.each(bucket, x):
        met = near <= distance * (1 + SLACK)
        rows, column, near, far = rows[met], column[met], near[met], far[met]
        reach = _half_chord(distance * (1 + SLACK), near) + distance * SLACK + rounding[rows]
        start, end = known.place(column, y[rows] - reach), known.place(column, y[rows] + reach, "right")
        sure = _half_chord(distance * (1 - SLACK), np.minimum(far, distance)) - distance * SLACK - rounding[rows]
        sure = np.where(far < distance * (1 - SLACK), sure, -1.0)
        inner, outer = known.place(column, y[rows] - sure), known.place(column, y[rows] + sure, "right")
        inner, outer = np.where(sure > 0, inner, start), np.where(sure > 0, outer, start)
        total[rows] += known.before[outer] - known.before[inner]
        for rim in ((start, inner), (outer, end)):
            for row, place in _runs(rows, *rim):
                dx, dy = x[row] - known.x[place], y[row] - known.y[place]
                within = np.sqrt(dx * dx + dy * dy) <= distance
                total += np.bincount(row[within], known.weight[place[within]], len(total)).astype(np.int64)
    return total


def _nearest(known: _Columns, bucket: np.ndarray, x: np.ndarray, y: np.ndarray, distance: float) -> pd.DataFrame:
    """`row, distance, near_x, near_y` for the rows with a location within `distance`; ties go to the first by x, then y."""
    best = np.full(len(x), distance)
    for rows, column, _, _ in known.each(bucket, x):
        place = known.place(column, y[rows])
        for at in (np.maximum(place - 1, known.start[column]), np.minimum(place, known.start[column + 1] - 1)):
            dx, dy = x[rows] - known.x[at], y[rows] - known.y[at]
            best[rows] = np.minimum(best[rows], np.sqrt(dx * dx + dy * dy))
    rounding = 4 * np.spacing(np.abs(y) + distance)
    found = [pd.DataFrame({"row": np.zeros(0, np.int64), "distance": np.zeros(0), "near_x": np.zeros(0), "near_y": np.zeros(0)})]
    for rows, column, near, _ in known.each(bucket, x):
        met = near <= best[rows] * (1 + SLACK)
        rows, column, near = rows[met], column[met], near[met]
        reach = _half_chord(best[rows] * (1 + SLACK), near) + best[rows] * SLACK + rounding[rows]
        for row, place in _runs(rows, known.place(column, y[rows] - reach), known.place(column, y[rows] + reach, "right")):
            dx, dy = x[row] - known.x[place], y[row] - known.y[place]
            apart = np.sqrt(dx * dx + dy * dy)
            kept = apart <= best[row]
            best_here = {"row": row, "distance": apart, "near_x": known.x[place], "near_y": known.y[place]}
            np.minimum.at(best, row[kept], apart[kept])
            found.append(pd.DataFrame({name: values[kept] for name, values in best_here.items()}))
    return pd.concat(found).sort_values(["row", "distance", "near_x", "near_y"]).drop_duplicates("row")


def within_reach(rows: pd.DataFrame, distance: float, nearest: bool) -> pd.DataFrame:
    """For the `is_left` rows (bucket, x, y, weight), what other rows of their bucket lie within `distance`.

    Gives `x, y, weight` with the `total` weight of those, or with the `nearest` of them.
    """
    bucket = rows.groupby(BUCKET, sort=False).ngroup().to_numpy()
    is_left = rows["is_left"].to_numpy(dtype=bool)
    x, y, weight = (rows[c].to_numpy() for c in ("x", "y", "weight"))
    out = []
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        known = _Columns(bucket[~is_left], int(bucket.max()) + 1, *(v[~is_left] for v in (x, y, weight)))
        left = np.flatnonzero(is_left)
        left = left[np.lexsort((y[left], bucket[left]))]
        for first in range(0, len(left), SEARCHED):
            at = left[first : first + SEARCHED]
            part = pd.DataFrame({"x": x[at], "y": y[at], "weight": weight[at]})
            if nearest:
                found = _nearest(known, bucket[at], x[at], y[at], distance)
                part = part.iloc[found["row"]].reset_index(drop=True).join(found.drop(columns="row").reset_index(drop=True))
            else:
                part["total"] = _totals(known, bucket[at], x[at], y[at], distance)
                part = part[part["total"] > 0]
            out.append(part)
    empty = ["x", "y", "weight", *(["distance", "near_x", "near_y"] if nearest else ["total"])]
    return pd.concat(out) if out else pd.DataFrame(columns=empty, dtype=float)
