"""Space-time cells: the grid the hot-cell analyses score.

A cell is three integers. x and y index 0.01-degree squares by
`floor(coordinate / step)`, computed by double division so that 40.51 falls in
4050 exactly as the divided double says. z is the day of the month (months
fold together), the day of the year, or the date as days since 1970-01-01.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """An inclusive box of cells: x, y and z ranges plus the cell side in degrees."""

    step: float = 0.01
    x_range: tuple[int, int] = (-7450, -7370)
    y_range: tuple[int, int] = (4050, 4090)
    z_range: tuple[int, int] = (1, 31)
    time_axis: str = "day_of_month"

    @property
    def shape(self) -> tuple[int, int, int]:
        return tuple(hi - lo + 1 for lo, hi in (self.x_range, self.y_range, self.z_range))

    @property
    def cells(self) -> int:
        nx, ny, nz = self.shape
        return nx * ny * nz

    def contains(self, x: Column, y: Column, z: Column) -> Column:
        return (
            x.between(*self.x_range)
            & y.between(*self.y_range)
            & z.between(*self.z_range)
        )

    def time_index(self, ts: Column) -> Column:
        if self.time_axis == "day_of_year":
            return F.dayofyear(ts)
        if self.time_axis == "date":
            return F.unix_date(F.to_date(ts))
        return F.dayofmonth(ts)


# The study area of the New York taxi analyses: x -74.50..-73.70, y 40.50..40.90
# (its top row of cells reaching 40.91), one day of the month per z; 102,951 cells.
NYC_GRID = Grid()

# The same area with one z per day of the year, so months stay apart; 1,215,486 cells.
NYC_GRID_DAY_OF_YEAR = Grid(z_range=(1, 366), time_axis="day_of_year")


def cell_index(coordinate: Column, step: float) -> Column:
    """Integer index of the grid line at or below `coordinate`.

    A coordinate too far out for a 32-bit index (beyond about 2e7 degrees
    with 0.01-degree cells) gets a null index instead of failing the job;
    such a cell lies outside every grid.
    """
    return F.floor(coordinate / F.lit(float(step))).try_cast("int")
