"""Counts points in polygon zones with holes.

Coordinates are whole numbers, so that tests of points on slanted lines are exact:
multiply degrees by a fixed factor and round first. A zone may span up to 2**31 units;
between longer sides the products would not fit 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.joins import range_join

EDGES = "array<struct<ax: bigint, ay: bigint, bx: bigint, by: bigint>>"


def ring_edges(corners: Column) -> Column:
    """The edges of a ring given as an array of corners (x, y); the last corner joins the first."""
    following = F.concat(F.slice(corners, 2, F.greatest(F.size(corners) - 1, F.lit(0))), F.slice(corners, 1, 1))
    edge = F.zip_with(corners, following, lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))
    return edge.cast(EDGES)


def _side(e: Column, x: Column, y: Column) -> Column:
    """Above 0 for points left of the edge, 0 on its line."""
    return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])


def on_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether the point lies on an edge."""
    return F.exists(edges, lambda e: (
        x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & y.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
        & (_side(e, x, y) == 0)
    ))


def within_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point to the right crosses an odd number of edges; for points on no edge."""
    crossed = F.filter(edges, lambda e: ((e["ay"] > y) != (e["by"] > y)) & ((_side(e, x, y) > 0) == (e["by"] > e["ay"])))
    return F.size(crossed) % 2 == 1


def count_in_polygons(points: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """`key, pickups`: rows of `points` (x, y) in each zone, zones without any included.

    `zones` has a unique `key`, its `border`, an array of corners (x, y), and `holes`, an
    array of such arrays, empty or null for none. Points on a border or on the line of
    a hole belong to the zone. A border of no corners holds nothing.

    Points at one place are counted together first. They meet the zones through the
    grid join on the borders' boxes, and only pairs found there are tested exactly.
    """
    shaped = zones.select(
        F.col(key).alias("_zone"),
        *[F.array_min(f"border.{a}").cast("double").alias(f"min_{a}") for a in ("x", "y")],
        *[F.array_max(f"border.{a}").cast("double").alias(f"max_{a}") for a in ("x", "y")],
        ring_edges(F.col("border")).alias("_border"),
        F.transform(F.coalesce("holes", F.array().cast("array<array<struct<x: bigint, y: bigint>>>")), ring_edges).alias("_holes"),
    )
    places = points.groupBy(F.col("x").cast("long").alias("px"), F.col("y").cast("long").alias("py")).agg(F.count("*").alias("_rows"))
    near = range_join(places.withColumns({"x": F.col("px").cast("double"), "y": F.col("py").cast("double")}), shaped)
    x, y = F.col("px"), F.col("py")
    in_hole = F.exists("_holes", lambda hole: ~on_ring(hole, x, y) & within_ring(hole, x, y))
    inside = near.where((on_ring(F.col("_border"), x, y) | within_ring(F.col("_border"), x, y)) & ~in_hole)
    found = inside.groupBy("_zone").agg(F.sum("_rows").alias("_pickups"))
    counted = zones.select(key).join(found, F.col(key) == F.col("_zone"), "left")
    return counted.select(key, F.coalesce("_pickups", F.lit(0)).cast("long").alias("pickups"))
