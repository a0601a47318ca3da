"""A Merkle manifest of a table: one root hash that vouches for every row.

Each row is a leaf, its hash. Leaves are ordered within their group; every `fanout`
consecutive nodes of a group become their common hash until one is left, the group's
subroot. Subroots, ordered by group, become the root in the same way. A row's proof lists
the hashes beside its way to the root. Whoever knows the root can check one row with
its proof alone, and two deliveries of a table are compared group by group without
reading them.

Method: conditional aggregates spread the children of a node into `fanout` columns.
All columns together hash to the node; all but a child's own are its siblings. Some
levels are folded at once: blocks of about BLOCK_ROWS neighbours are brought together by
one shuffle and folded by nested windows that share its partitioning and order.
Ten levels cost one shuffle of hashes, a table of blocks a thousandth as long
goes on, and no group, however large, meets in one task. Texts are never shuffled.

Defined results: null fields are hashed as `-`, which no value looks like; a null group
comes first; equal order values are ordered by leaf; repeated rows are leaves of
their own; an empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.words import store_step
from hotgrid.sources.storage import fresh_dir

BLOCK_ROWS = 1024
NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def row_digest(*fields: Column | str) -> Column:
    """Lowercase hex SHA-256 of the fields' values, each with its length in bytes, so that no two rows read alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the proof of its place."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Lowercase hex SHA-256 of all sibling hashes in a proof, from leaf to root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(nodes: DataFrame, order: str, path: str) -> DataFrame:
    """`nodes` with their `position` in `grp`, from 0, and the group's `size`.

    Rows are sorted over all tasks; a row's place in its task and the counts of the
    tasks before give its position, so no group is sorted as a whole.
    """
    keys = ["grp", order, "digest"]
    placed = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    stored = store_step(placed, path).withColumn("task", F.shiftright("at", 33))
    per_task = stored.groupBy("grp", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("grp")
    before = F.sum("rows").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("grp", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("size"))
    return stored.join(starts, ["grp", "task"]).withColumn("position", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _levels_at_once(rows: int, fanout: int) -> int:
    """Levels that join `rows` neighbours, or a whole block of them if there are more."""
    levels = 1
    while fanout**levels < rows and fanout ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    return levels


def _fold_blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """`nodes` with the number and hash of their `block`, `levels` up, and the `steps` from each node to that hash."""
    parents = [f"parent{level}" for level in range(levels + 1)]
    out = nodes.withColumns({p: F.expr(f"position div {fanout**level}") for level, p in enumerate(parents)})
    out = out.withColumn("hash", F.col("digest")).repartition("grp", parents[levels])
    for level in range(levels):
        family = Window.partitionBy("grp", *parents[:level:-1])
        slot = F.col(parents[level]) % fanout
        children = [f"child{i}" for i in range(fanout)]
        out = out.withColumns({c: F.coalesce(F.max(F.when(slot == i, F.col("hash"))).over(family), F.lit("")) for i, c in enumerate(children)})
        before = F.concat(*[F.when(slot > i, F.col(c)).otherwise("") for i, c in enumerate(children)])
        after = F.concat(*[F.when(slot < i, F.col(c)).otherwise("") for i, c in enumerate(children)])
        several = F.col("size") > fanout**level
        out = out.withColumns({
            f"step{level}": F.when(several, F.struct(before.alias("before"), after.alias("after"))),
            "hash": F.when(several, F.sha2(F.concat(*children), 256)).otherwise(F.col("hash")),
        }).drop(*children)
    steps = F.array_compact(F.array(*[f"step{level}" for level in range(levels)]))
    return out.select(*nodes.columns, F.col(parents[levels]).alias("block"), F.col("hash").alias("block_hash"), steps.alias("steps"))


def _climb(nodes: DataFrame, fanout: int, folder: str) -> list[tuple[DataFrame, int]]:
    """`nodes`, their blocks, the blocks of these and so on, up to one row for each group; each with the levels to the next."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tables = []
    while not tables or largest > 1:
        levels = _levels_at_once(largest, fanout)
        width = fanout**levels
        tables.append((nodes, levels))
        blocks = _fold_blocks(nodes, fanout, levels).where(F.col("position") % width == 0).select(
            "grp", F.col("block").alias("position"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("block_hash").alias("digest")
        )
        nodes = store_step(blocks, f"{folder}/{len(tables)}")
        largest = -(-largest // width)
    return [*tables, (nodes, 0)]


def _descend(tables: list[tuple[DataFrame, int]], tops: DataFrame, fanout: int) -> DataFrame:
    """The first of `tables` with what `tops` says of each group, its `proof` prolonged down to each node."""
    above = tops
    for nodes, levels in reversed(tables[:-1]):
        known = above.select("grp", F.col("position").alias("block"), "subroot", "root", "proof")
        joined = _fold_blocks(nodes, fanout, levels).join(known, ["grp", "block"])
        above = joined.select(*nodes.columns, "subroot", "root", F.concat("steps", "proof").alias("proof"))
    return above


def build_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: dict[str, Column], fanout: int = 2) -> DataFrame:
    """The manifest of `rows`: columns `keep`, then `leaf`, `subroot`, `root` and `proof`.

    `leaf` is the hash of a row, `group` a text column and `order` the column that
    orders the leaves of a group. Each step of `proof` holds the hashes `before` and
    `after` a node among its siblings, from the leaf's level up.
    """
    folder = fresh_dir(rows.sparkSession, "manifest")
    kept = {f"kept{i}": column for i, column in enumerate(keep.values())}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("grp"),
        F.col(order).alias("ordinal"),
        leaf.alias("digest"),
        *[column.alias(name) for name, column in kept.items()],
    )
    tables = _climb(_numbered(leaves, "ordinal", f"{folder}/leaves"), fanout, f"{folder}/blocks")
    subroots = tables[-1][0].select(F.lit("").alias("grp"), F.col("grp").alias("ordinal"), "digest")
    upper = _climb(_numbered(subroots, "ordinal", f"{folder}/subroots"), fanout, f"{folder}/upper")
    root = upper[-1][0].select("grp", "position", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.expr(NO_STEPS).alias("proof"))
    groups = _descend(upper, root, fanout)
    tops = groups.select(F.col("ordinal").alias("grp"), F.lit(0).alias("position"), F.col("digest").alias("subroot"), "root", "proof")
    manifest = _descend(tables, tops, fanout)
    return manifest.select(
        *[F.col(name).alias(wanted) for name, wanted in zip(kept, keep, strict=True)], F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )
