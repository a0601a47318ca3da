"""Groups documents whose sets of word shingles are nearly equal (n-gram Jaccard join).

Two sets can only reach the threshold if they share one of their first few
members in any order that is the same for all documents (prefix filter). Rare
shingles come first here, so unrelated documents hardly ever meet. How rare a
shingle is, is estimated from counts over all documents: those of its words, and
its own where it is common. An estimate may be off, as any order is correct.

Documents that share a prefix shingle are paired if their sizes (length filter)
and the places of that shingle (positional filter) still allow enough overlap, and
if their members are spread alike over 64 ranges (suffix filter). What remains is
compared in full, once per pair.

Large groups of copies make no quadratic work:

* Documents with equal sets are one node from the start.
* Each shared shingle has a hub, the document where it comes earliest, which tends
  to be the original of edited copies. All others are compared with the hub first.
* After that, only pairs that no common hub links already are compared.

Links join documents to components; a component is named by its smallest doc_id.

Defined results: words are runs of characters other than ASCII white space, A-Z in
lower case. A text of fewer words than a shingle is one shingle of all its words. A
null or blank text has no shingles and links with nothing. Rows that share a doc_id
are one node; rows with a null id get no component.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.words import flag_likely_members, free_kept_caches, read_corpus_table, store_step
from hotgrid.operators.components import connected_components
from hotgrid.sources.storage import fresh_dir

RANGES = 64
SLOT_BITS = 22
BLOCKS = 64
MAX_CACHED_WORDS = 100_000
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, prefix array<long>, spread binary"


class ShingleHasher:
    """Hashes the words of texts, each distinct word once, and combines them to shingles of `width` words."""

    def __init__(self, width: int):
        self.width = width
        free_kept_caches()
        self.known: dict[bytes, int] = {}

    def words(self, text: str | None) -> np.ndarray:
        words = text.encode("utf-8", "replace").lower().split() if text else []
        known = self.known
        if len(known) > MAX_CACHED_WORDS:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = xxhash.xxh3_64_intdigest(w)
        return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """One hash per shingle, in text order, repeats included."""
        width = min(self.width, len(words))
        if not width:
            return words
        count = len(words) - width + 1
        out = np.full(count, width, dtype=np.uint64)
        for i in range(width):
            out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return out ^ (out >> np.uint64(32))


def _slots(hashes: np.ndarray) -> np.ndarray:
    """The two counters of each hash."""
    last = np.uint64((1 << SLOT_BITS) - 1)
    return np.stack([hashes >> np.uint64(64 - SLOT_BITS), hashes & last]).astype(np.int64)


def _count_hashes(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """One table of counters for the words and shingles of a task, in packed blocks."""
    hasher = ShingleHasher(width)
    counts = np.zeros(1 << SLOT_BITS, dtype="<u4")
    for batch in batches:
        for text in batch["text"]:
            words = hasher.words(text)
            np.add.at(counts, _slots(words), 1)
            np.add.at(counts, _slots(np.unique(hasher.shingles(words))), 1)
    blocks = [zlib.compress(c.tobytes(), 1) for c in np.split(counts, BLOCKS)]
    yield pd.DataFrame({"block": range(BLOCKS), "counts": blocks})


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(c), "<u4").astype(np.uint64) for c in rows["counts"])
    return pd.DataFrame({"block": rows["block"].iloc[:1], "rarity": [np.log1p(total).astype("<f2").tobytes()]})


def count_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """How often words and shingles occur in all of `docs`, as logarithms, and from where on a shingle is common.

    Hashes share a fixed number of counters, so the table has the same size for any
    corpus. The smaller of a hash's two counters is the better estimate. A shingle is
    common if both stand out from what chance puts there.
    """
    counts = docs.select("text").mapInPandas(partial(_count_hashes, width=width), "block int, counts binary")
    blocks = counts.groupBy("block").applyInPandas(_add_counts, "block int, rarity binary").toPandas()
    if not len(blocks):
        return np.zeros(1 << SLOT_BITS, dtype="<f2"), 0.0
    table = np.frombuffer(b"".join(blocks.sort_values("block")["rarity"]), "<f2")
    usual = np.expm1(np.median(table))
    return table, float(np.log1p(usual + 3 * np.sqrt(usual) + 2.5))


def _sketch(batches: Iterator[pd.DataFrame], counted, width: int, percent: int) -> Iterator[pd.DataFrame]:
    hasher = ShingleHasher(width)
    table, common = counted.value
    table = table.astype(np.float32)
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = hasher.words(text)
            members, first = np.unique(hasher.shingles(words), return_index=True)
            n = len(members)
            rarity = table[_slots(words)].min(axis=0)
            estimate = sum(rarity[first + i] for i in range(min(width, len(words)))) if n else np.zeros(0)
            own = table[_slots(members)].min(axis=0)
            rank = np.where(own > common, 1000.0 + own.astype(np.float64), estimate).round(1)
            prefix = members[np.lexsort((members, rank))][: n - -(-percent * n // 100) + 1 if n else 0]
            spread = np.bincount((members >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype("<u4")
            rows.append((n, xxhash.xxh3_128_digest(members.tobytes()), prefix.view(np.int64), spread.tobytes()))
        sketch = pd.DataFrame(rows, columns=["n_shingles", "set_id", "prefix", "spread"])
        yield sketch.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_shingles", "set_id", "prefix", "spread"]]


def _spread_filter(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[c]), "<u4").reshape(-1, RANGES).astype(np.int64) for c in ("spread_a", "spread_b"))
            overlap = np.minimum(a, b).sum(axis=1)
            batch = batch[(100 + percent) * overlap >= percent * (a.sum(axis=1) + b.sum(axis=1))]
        yield batch[["a", "b"]]


def _compare(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        linked = []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.loc[linked, ["a", "b"]]


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    hasher = ShingleHasher(width)
    for batch in batches:
        members = [np.unique(hasher.shingles(hasher.words(t))).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "members": members})


def link_similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` for every row of `docs` (doc_id, text).

    Documents link when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = fresh_dir(spark, "jaccard-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return store_step(df, f"{folder}/{name}")

    counted = spark.sparkContext.broadcast(count_shingles(docs, width))
    sketches = stored(docs.mapInPandas(partial(_sketch, counted=counted, width=width, percent=percent), SKETCH_SCHEMA), "sketches")
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    nodes = filled.select(F.col("doc_id").alias("node"), "set_id", F.col("n_shingles").alias("size"), "prefix").join(
        classes, ["node", "set_id"], "left_semi"
    )
    entries = nodes.select("node", "size", F.posexplode("prefix").alias("pos", "shingle"))
    shared = entries.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    # `earlier`: how many members before this one another document can have in common.
    earlier = F.row_number().over(Window.partitionBy("node").orderBy("pos")) - 1
    hits = stored(entries.join(shared.select("shingle"), "shingle").withColumn("earlier", earlier), "hits")
    hubs = hits.groupBy("shingle").agg(F.min(F.struct("pos", "node", "size", "earlier")).alias("hub"))

    def may_link(a: str, b: str) -> Column:
        overlap = F.expr(f"least({a}.earlier, {b}.earlier) + least({a}.size - {a}.pos, {b}.size - {b}.pos)")
        return (100 + percent) * overlap >= percent * F.expr(f"{a}.size + {b}.size")

    spreads = filled.select(F.col("doc_id").alias("node"), "spread")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The links among `pairs` (a, b), after the suffix filter and a full comparison."""
        for side in ("a", "b"):
            pairs = pairs.join(spreads.toDF(side, f"spread_{side}"), side)
        pairs = stored(pairs.mapInPandas(partial(_spread_filter, percent=percent), "a long, b long").distinct(), f"{name}_pairs")
        asked = pairs.select("a").unionAll(pairs.select("b"))
        sets = flag_likely_members(docs, "doc_id", asked).where("likely")
        sets = stored(sets.mapInPandas(partial(_sets, width=width), "doc_id long, members binary"), f"{name}_sets")
        for side in ("a", "b"):
            pairs = pairs.join(sets.toDF(side, f"set_{side}"), side)
        return stored(pairs.mapInPandas(partial(_compare, percent=percent), "a long, b long"), name)

    with_hub = hits.alias("x").join(hubs.alias("h"), "shingle").select("x.*", "hub")
    to_hub = with_hub.select(F.struct("pos", "node", "size", "earlier").alias("x"), "hub").where(
        (F.col("x.node") != F.col("hub.node")) & may_link("x", "hub")
    )
    hub_links = linked(to_hub.select(F.col("x.node").alias("a"), F.col("hub.node").alias("b")).distinct(), "hub_links")

    owner = hub_links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("owner"))
    owned = with_hub.join(owner, "node", "left").withColumn("owner", F.coalesce("owner", "node"))
    owned = owned.where(F.col("node") != F.col("hub.node")).drop("hub")
    mixed = owned.groupBy("shingle").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low < high")
    owned = stored(owned.join(mixed.select("shingle"), "shingle"), "open")
    others = (
        owned.alias("x")
        .join(owned.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
        .where((F.col("x.node") < F.col("y.node")) & (F.col("x.owner") != F.col("y.owner")) & may_link("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    links = hub_links.unionByName(linked(others, "other_links"))
    components = connected_components(links, "a", "b")
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .join(components.select("node", "component"), "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: four-word shingles, similarity of at least 0.85."""
    return link_similar_documents(read_corpus_table(spark, data_dir, "documents", "doc_id", "text"), width=4, percent=85)
