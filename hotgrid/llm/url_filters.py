"""Allows or blocks web addresses by lists of hosts and paths, however long the lists.

A rule holds for its host and all hosts below it, for paths that start with its path;
the longest rule that holds decides, and an address without one gets the default
verdict.

Method: rules are stored as sorted arrays of 64-bit xxHash keys with their full texts
beside them. Spark sorts the rules by key over all tasks, and each task writes one
segment. Workers map the segments into memory, so that all workers of a machine share
one copy and only pages that are searched are read. A batch of addresses is looked up
with a few vectorised binary searches, and each hit is confirmed by its full text, so
two texts with one key are never confused. No address is shuffled.

A second kind of entry lists, for each host, how long its rules' paths are. So only
those beginnings of a path are looked up that may be rules.

Defined results: a null address, or one without `://`, has an empty host and path and
gets the default verdict; an address without a path has an empty one, which no rule
with a path fits; of rules for one host and path a blocking one wins, so repeated rules
change nothing; rules with a null host, path or verdict are left out; of equally
long rules the one with the longer host wins; an empty list of rules leaves every
address to the default.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh64_intdigest

from hotgrid.llm.files import new_file, open_store
from hotgrid.llm.words import read_corpus_table
from hotgrid.sources.storage import fresh_dir

SEED = 42  # of Spark's own xxhash64
SEGMENT_RULES = 4_000_000
SAMPLE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_entry(host: str) -> str:
    return f":{host}"


def rule_entry(host: str, path: str) -> str:
    """The text of a rule; the host's length keeps host and path apart."""
    return f"{len(host)}:{host}{path}"


def key_of(entry: str) -> int:
    return xxh64_intdigest(entry.encode("utf-8", "replace"), SEED)


def _entries(rules: DataFrame) -> DataFrame:
    """One row for each stored text: `entry`, `value` (a verdict, or lengths of paths) and its `key`."""
    distinct = (
        rules.select(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), "path", "verdict")
        .dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("value"))  # "block" comes after "allow"
    )
    texts = distinct.select(F.concat(F.char_length("host").cast("string"), F.lit(":"), "host", "path").alias("entry"), "value")
    lengths = distinct.groupBy("host").agg(F.array_join(F.collect_set(F.char_length("path")), ",").alias("value"))
    both = texts.unionByName(lengths.select(F.concat(F.lit(":"), "host").alias("entry"), "value"))
    return both.withColumn("key", F.xxhash64("entry"))


def write_filter(rules: DataFrame, folder: str) -> list[tuple[int, int, str]]:
    """Store `rules` (host, path, verdict `allow` or `block`) in `folder`.

    Returns the segments: smallest and largest key, and file. Their number grows
    with the rules, one for each SEGMENT_RULES or less.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        file = new_file(folder, ".arrow")
        store, path = open_store(file)
        with store.open_output_stream(path) as out, pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table.combine_chunks(), max_chunksize=table.num_rows)
        keys = table["key"]
        yield pa.RecordBatch.from_pydict({"low": [keys[0].as_py()], "high": [keys[-1].as_py()], "file": [file]})

    entries = _entries(rules)
    segments = -(-entries.count() // SEGMENT_RULES) or 1
    ordered = entries.repartitionByRange(segments, "key").sortWithinPartitions("key", "entry")
    return sorted(tuple(r) for r in ordered.mapInArrow(write, "low long, high long, file string").collect())


@lru_cache(maxsize=256)
def _segment(file: str) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Keys, texts and values of a segment, mapped into memory where the store allows it."""
    store, path = open_store(file)
    source = pa.memory_map(path) if store.type_name == "local" else store.open_input_file(path)
    batch = pa.ipc.open_file(source).get_batch(0)
    return batch["key"].to_numpy(), batch["entry"], batch["value"]


def look_up(segments: list[tuple[int, int, str]], entries: list[str]) -> dict[str, str]:
    """The values of those `entries` that are stored."""
    keys = np.fromiter(map(key_of, entries), dtype=np.uint64, count=len(entries)).view(np.int64)
    found = {}
    for low, high, file in segments:
        asked = np.flatnonzero((keys >= low) & (keys <= high))
        if not len(asked):
            continue
        stored, texts, values = _segment(file)
        first, end = (np.searchsorted(stored, keys[asked], side) for side in ("left", "right"))
        for i, at, stop in zip(asked[first < end], first[first < end], end[first < end], strict=True):
            for place in range(at, stop):  # more than one only if two texts share a key
                if texts[place].as_py() == entries[i]:
                    found[entries[i]] = values[place].as_py()
    return found


def hosts_above(host: str) -> list[str]:
    """The host and all domains it lies in, longest first."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def judge(segments: list[tuple[int, int, str]], hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
    """The deciding rule and its verdict for each address; both None where no rule holds."""
    domains = {host: hosts_above(host) for host in set(hosts)}
    known = look_up(segments, list({host_entry(d) for above in domains.values() for d in above}))
    lengths = {entry[1:]: [int(n) for n in value.split(",")] for entry, value in known.items()}
    listed = {host: [d for d in above if d in lengths] for host, above in domains.items()}

    def candidates(host: str, path: str) -> list[tuple[str, str]]:
        return [(d, path[:n]) for d in listed[host] for n in lengths[d] if n <= len(path)]

    wanted = [candidates(host, path) for host, path in zip(hosts, paths, strict=True)]
    verdicts = look_up(segments, list({rule_entry(*c) for rules in wanted for c in rules}))
    out = []
    for rules in wanted:
        held = [r for r in rules if rule_entry(*r) in verdicts]
        best = max(held, key=lambda r: (len(r[0]) + len(r[1]), len(r[0])), default=None)
        out.append((None, None) if best is None else ("".join(best), verdicts[rule_entry(*best)]))
    return out


def filter_urls(pages: DataFrame, segments: list[tuple[int, int, str]], default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` of each `url`; columns of these names are replaced.

    `segments` is what `write_filter` returned.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = pages.drop(*added)
    after_scheme = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    address = F.regexp_extract(F.coalesce(after_scheme, F.lit("")), r"(?s)^([^?#]*)", 1)
    host = F.translate(F.substring_index(address, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = kept.withColumns({"host": host, "path": address}).withColumn("path", F.expr("substring(path, char_length(host) + 1)"))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = judge(segments, batch["host"].tolist(), batch["path"].tolist())
            rules, verdicts = zip(*found, strict=True) if found else ((), ())
            yield batch.assign(rule=list(rules), verdict=[v or default for v in verdicts])

    schema = StructType([*split.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])
    return split.mapInPandas(decide, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by SAMPLE_RULES, which block by domain and language folder."""
    rules = spark.createDataFrame(SAMPLE_RULES, "verdict string, host string, path string")
    segments = write_filter(rules, fresh_dir(spark, "url-filter"))
    return filter_urls(read_corpus_table(spark, data_dir, "pages", "page_id", "url"), segments).drop("url")
