"""Filters of points against a constant rectangle or a constant point and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.parsing import point_x, point_y, rectangle_box, rectangle_corners
from hotgrid.operators.joins import _PAD_ABSOLUTE, _PAD_RELATIVE, planar_distance, valid_distance


def contains_expr(rectangle_text: str, x: str = "x", y: str = "y", normalize: bool = False):
    """Boolean expression: the constant rectangle text contains point (x, y), borders included.

    The text is parsed by the same expressions as rectangle tables and folded
    to constants by the optimizer; an invalid text contains nothing.
    """
    min_x, min_y, max_x, max_y = rectangle_box(*rectangle_corners(F.lit(rectangle_text)), normalize=normalize)
    px, py = F.col(x), F.col(y)
    return F.coalesce((px >= min_x) & (px <= max_x) & (py >= min_y) & (py <= max_y), F.lit(False))


def range_filter(points: DataFrame, rectangle_text: str, x: str = "x", y: str = "y") -> DataFrame:
    """Rows of `points` inside the rectangle `x1,y1,x2,y2`, borders included."""
    return points.where(contains_expr(rectangle_text, x, y))


def within_expr(point_text: str, d, x: str = "x", y: str = "y", distance: str | None = None):
    """Boolean expression: (x, y) lies within planar distance `d` of the constant point text."""
    if not valid_distance(d):
        return F.lit(False)
    dd = float(d)
    cx, cy = point_x(F.lit(point_text)), point_y(F.lit(point_text))
    px, py = F.col(x), F.col(y)
    pad = dd * (1.0 + _PAD_RELATIVE) + _PAD_ABSOLUTE
    # A box test first: cheap comparisons that rule out almost every row before the square root.
    in_box = (px >= cx - pad) & (px <= cx + pad) & (py >= cy - pad) & (py <= cy + pad)
    dist = F.col(distance) if distance else planar_distance(px, py, cx, cy)
    return F.coalesce(in_box & (dist <= F.lit(dd)), F.lit(False))


def distance_filter(points: DataFrame, point_text: str, d, x: str = "x", y: str = "y",
                    distance: str = "distance") -> DataFrame:
    """Rows of `points` within distance `d` of the point text `x,y`, with the distance added."""
    cx, cy = point_x(F.lit(point_text)), point_y(F.lit(point_text))
    with_dist = points.withColumn(distance, planar_distance(F.col(x), F.col(y), cx, cy))
    return with_dist.where(within_expr(point_text, d, x, y, distance=distance))
