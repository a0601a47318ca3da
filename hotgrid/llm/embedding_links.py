"""Links nearly parallel embeddings with lattice hashing.

Each of several tables projects the unit vectors at random and rounds the result,
eight dimensions at a time, to the nearest point of the E8 lattice, the densest
packing there is in eight dimensions. Close vectors often round to the same points.
Where a border runs between them, one of them mostly finds the other by probing:
each vector also visits the next closest cells of every table. Vectors that meet in
a cell of at least one of them are compared exactly, in double precision.

With the defaults a pair at cosine 0.95 is missed about once in a thousand times,
closer pairs less often. Cells shrink as projected distances do in longer vectors,
so this holds for any length. A cell gathers about one unrelated vector in 4,000. For
much larger tables raise `blocks`, which divides that share by about 100, and give
more `tables` to keep the recall.

Equal vectors are one vector with a count. Cells with many vectors are cut into parts
that are compared pair by pair in separate tasks. Links are counted where two vectors
meet first and never written out one by one; only a spanning forest of each cell's
links goes on to the connected components.

Defined results: vectors that are null, zero, or hold null or non-finite components
link with nothing and are kept. Vectors link only with vectors of their own length. Rows
that repeat a vec_id with an equal vector count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.words import read_corpus_table
from hotgrid.operators.components import connected_components
from hotgrid.sources.storage import fresh_dir

PART_ROWS = 1500
GROUP_ROWS = 20_000
# The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs.
NEIGHBOURS = np.array(
    [v for v in product((-1.0, 0.0, 1.0), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1.0, -1.0)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@dataclass(frozen=True)
class LatticeHash:
    dimensions: int
    tables: int = 8
    blocks: int = 2
    probes: int = 2
    cell_width: float | None = None

    def places(self, units: np.ndarray) -> np.ndarray:
        """Cell keys per vector and table: its own cell, then the `probes` next closest ones."""
        rng = np.random.default_rng(11)
        width = 8 * self.blocks
        cell_width = self.cell_width or 0.3 * np.sqrt(64 / max(self.dimensions, width))
        mixers = rng.integers(1, 1 << 62, (self.tables, width), dtype=np.int64) | 1
        out = np.empty((len(units), self.tables, 1 + self.probes), dtype=np.int64)
        for t in range(self.tables):
            directions = np.linalg.qr(rng.normal(size=(max(self.dimensions, width), width)))[0][: self.dimensions]
            x = units @ directions / cell_width
            own = np.concatenate([nearest_lattice_point(x[:, b : b + 8]) for b in range(0, width, 8)], axis=1)
            keys = (2 * own).astype(np.int64) * mixers[t]  # twice a lattice point is whole
            out[:, t, 0] = keys.sum(axis=1) + t
            # A neighbour differs in one block; the closest lie where the rest points.
            gain = np.concatenate([(x - own)[:, b : b + 8] @ NEIGHBOURS.T for b in range(0, width, 8)], axis=1)
            shift = np.concatenate([(2 * NEIGHBOURS).astype(np.int64) @ mixers[t, b : b + 8] for b in range(0, width, 8)])
            closest = np.argsort(-gain, axis=1, kind="stable")[:, : self.probes]
            out[:, t, 1:] = out[:, t, :1] + shift[closest]
        return out


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _meet_here(cell: int, table: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether `cell` is the first place where each pair of vectors meets; a and b are their places."""
    a_visits, b_visits = (b[:, :, :1] == a).any(axis=2), (a[:, :, :1] == b).any(axis=2)
    first = (a_visits | b_visits)[:, : table + 1].argmax(axis=1) == table
    own_a, own_b = a[:, table, 0], b[:, table, 0]
    both = a_visits[:, table] & b_visits[:, table]
    chosen = np.where(both, np.minimum(own_a, own_b), np.where(a_visits[:, table], own_b, own_a))
    return first & (chosen == cell)


def _link_cell(rows: pd.DataFrame, units: np.ndarray, places: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links counted here per row, and the row each one's links lead to, for one pair of parts of one cell."""
    n = len(rows)
    cell, table, low, high = (rows[c].iat[0] for c in ("cell", "table", "low", "high"))
    part, own, weight = (rows[c].to_numpy() for c in ("part", "own", "copies"))
    near = np.triu(units @ units.T >= cosine, 1)
    if low != high:
        near &= part[:, None] != part[None, :]
    i, j = np.nonzero(near)
    counts, root = np.zeros(n, dtype=np.int64), np.arange(n)
    keep = own[i] | own[j]
    i, j = i[keep], j[keep]
    for at in range(0, len(i), 50_000):
        x, y = i[at : at + 50_000], j[at : at + 50_000]
        new = _meet_here(cell, table, places[x], places[y])
        np.add.at(counts, x[new], weight[y[new]])
        np.add.at(counts, y[new], weight[x[new]])
    while len(i):  # smallest row reachable in this cell
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (before == root).all():
            break
    return counts, root


def link_embeddings(embeddings: DataFrame, cosine: float = 0.95, **settings) -> DataFrame:
    """`vec_id, n_links, component_id, kept` for every row of `embeddings` (vec_id, embedding).

    Pairs with a cosine of at least `cosine` link. `settings` are those of LatticeHash.
    """
    spark = embeddings.sparkSession
    folder = fresh_dir(spark, "embedding-links")
    embeddings = embeddings.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.where(usable & F.col("vec_id").isNotNull())
    classes = vectors.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies"))
    classes.write.parquet(f"{folder}/vectors")
    classes = spark.read.schema(classes.schema).parquet(f"{folder}/vectors")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, same in batch.groupby(batch["embedding"].map(len)):
                places = LatticeHash(dimensions, **settings).places(_unit(same["embedding"]))
                each = places.shape[1] * places.shape[2]
                yield pd.DataFrame(
                    {
                        "node": np.repeat(same["node"].to_numpy(), each),
                        "dimensions": dimensions,
                        "cell": places.ravel(),
                        "table": np.tile(np.repeat(np.arange(places.shape[1]), places.shape[2]), len(same)),
                        "own": np.tile(np.arange(places.shape[2]) == 0, len(same) * places.shape[1]),
                    }
                )

    visits = classes.select("node", "embedding").mapInPandas(visit, "node long, dimensions int, cell long, table int, own boolean")
    visits.write.parquet(f"{folder}/visits")
    visits = spark.read.schema(visits.schema).parquet(f"{folder}/visits")
    cells = visits.groupBy("dimensions", "cell", "table").agg(F.count("*").alias("n"), F.max("own").alias("owned")).where("n > 1 and owned")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meetings = (
        visits.join(cells, ["dimensions", "cell", "table"])
        .select("node", "dimensions", "cell", "table", "own", part.alias("part"), parts.alias("parts"))
        .select("*", other.alias("other"))
        .select("node", "dimensions", "cell", "table", "own", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    groups = visits.count() // GROUP_ROWS + 1
    meetings = meetings.withColumn("group", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(groups)))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["cell", "table", "low", "high", "node"], ignore_index=True)
        units = _unit(group["embedding"])
        places = LatticeHash(units.shape[1], **settings).places(units)
        keys = group[["cell", "table", "low", "high"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(group)]
        node, found = group["node"].to_numpy(), []
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end - start > 1:
                counts, root = _link_cell(group.iloc[start:end], units[start:end], places[start:end], cosine)
                hit = np.flatnonzero((counts > 0) | (root != np.arange(end - start)))
                found.append(np.stack([node[start + hit], node[start + root[hit]], counts[hit]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64), columns=["node", "root", "links"])

    linked = meetings.join(classes, "node").groupBy("dimensions", "group").applyInPandas(link, "node long, root long, links long")
    linked.write.parquet(f"{folder}/linked")
    linked = spark.read.schema(linked.schema).parquet(f"{folder}/linked")
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(linked.where("node != root").select("node", "root").distinct(), "node", "root")
    found = (
        classes.join(counts, "node", "left")
        .join(components.select("node", "component"), "node", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    key = F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding"))
    return (
        embeddings.select("vec_id", key.alias("embedding"))
        .join(found, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_parallel_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and kept vectors among all embeddings at a cosine of 0.95."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
