"""Connected components of a graph given as an edge table.

The large-star / small-star algorithm of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014) runs as DataFrame
aggregations and joins and converges in a logarithmic number of rounds, so
long chains do not need one round per link. Each round's edges are
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a job survive the loss of executors.

Node ids are longs; every node ends up labelled with the smallest id in its
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.sources.storage import ensure_checkpoint_dir

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (
        both.join(smallest, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
    smallest = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = oriented.join(smallest, "hi").select(F.col("lo").alias("u"), F.col("m").alias("v"))
    own = smallest.select(F.col("hi").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent of its own.

    One aggregation per node: how many parents it has and whether it is a parent.
    """
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("parents"), F.lit(False).alias("is_parent")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("parents"), F.lit(True).alias("is_parent"))
    )
    per_node = roles.groupBy("n").agg(F.sum("parents").alias("parents"), F.max("is_parent").alias("is_parent"))
    broken = per_node.where((F.col("parents") > 1) | ((F.col("parents") >= 1) & F.col("is_parent")))
    return broken.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """`node, component` for every node that appears in an edge; component = smallest node id.

    Nodes without edges are not listed; callers label them with themselves.
    Raises if the rounds do not converge within `max_rounds`.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).checkpoint(eager=True)
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    current = (
        pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    else:
        if not _is_star_forest(current):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parents = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(parents, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
