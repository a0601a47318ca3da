"""Removes passages that stand earlier in the corpus already, to the byte.

A byte goes if any 100-byte string over it also starts earlier: in a document with a
smaller id, or before it in the same one. This is what a suffix array of the whole
corpus would tell, cut off at 100 bytes. It is built by prefix doubling: a stretch of
2n bytes is named by the pair of names of its halves, and Spark ranks equal names
together. Positions whose name is unique at some length are settled and leave.

Ranking every position would shuffle many times the corpus. Two ideas avoid that:

* Names are hashes of the pairs, the same in every document, so each task doubles
  them to any length on its own. Only settling needs a shuffle.
* Every 100-byte string elects one of its 28-byte pieces, the one with the smallest
  name. Equal strings elect the same piece at the same place. So it is enough to rank
  runs of strings that elected one piece, about one per 25 bytes. Each run is known by
  its core: the 64 bytes that begin with the piece or, where it lies late in the
  strings, end with it. All strings of the run hold the core, and phrases shorter than
  that, which recur everywhere, make no work.

Lengths then grow from round to round, and each round drops what it settles:

1. at 64 bytes, cores that occur once leave;
2. at the length of the whole run, runs that equal an earlier run are copies, and a
   first run whose core is in no other run is original;
3. at 100 bytes, the strings of the few runs left, those where a copy begins, ends or
   was edited, are ranked one by one.

Names have 64 bits; two different strings of 100 bytes are confused about once in
10**19 comparisons. Texts cross the network twice at most, and only those that hold
something repeated.

Defined results: a null text is empty; texts under 100 bytes stay whole; repeated rows
with one doc_id are judged as one document; rows with a null id stay whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.words import flag_likely_members, read_corpus_table, store_step
from hotgrid.sources.storage import fresh_dir

LENGTH = 100
PIECE = 28
CORE = 64
STRETCH = 1 << 20  # strings handled at a time, which bounds memory for very long texts
JOINED = 1 << 14  # bytes of short texts handled together
PLACE_BITS = np.uint64(24)
ACROSS = np.uint64((1 << 64) - 1)
BYTE_NAMES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
RUN_SCHEMA = "doc_id long, start int, size int, core long, run long"
REPORT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,end:int>>"


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two stretches side by side, from their names."""
    x = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _names(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Names of all stretches of PIECE and of 64 bytes, by doubling."""
    names = BYTE_NAMES[np.frombuffer(data, np.uint8)]
    for length in (1, 2, 4, 8, 16, 32):
        names = _pair(names[:-length], names[length:])
        if length == 8:
            pieces = _pair(names[: 16 - PIECE], names[PIECE - 16 :])
    return pieces, names


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def elected_runs(data: bytes, ends: Iterable[int] = ()) -> np.ndarray:
    """Runs of consecutive strings that elect the same piece, in the same half: rows of start, size, name of the core, name of the run.

    `data` may be several texts joined, which end at `ends`; strings across an end are left out.
    """
    found = [np.zeros((4, 0), dtype=np.int64)]
    for base in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[base : base + STRETCH + LENGTH - 1]
        pieces, names = _names(part)
        places = np.arange(len(pieces), dtype=np.uint64)
        lowest = _window_minimum(pieces >> PLACE_BITS << PLACE_BITS | places, LENGTH - PIECE + 1)
        for end in ends:
            lowest[max(end - base - LENGTH + 1, 0) : max(end - base, 0)] = ACROSS
        start = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        next_start = np.append(start[1:], len(lowest))
        within = lowest[start] != ACROSS
        start, next_start = start[within], next_start[within]
        piece = (lowest[start] & np.uint64((1 << 24) - 1)).astype(np.int64)
        # Before this place, the piece lies too late in the strings for the core to begin with it.
        turn = np.clip(piece - (LENGTH - CORE), start, next_start)
        start, next_start = np.stack([start, turn], axis=1).ravel(), np.stack([turn, next_start], axis=1).ravel()
        core = np.stack([piece + PIECE - CORE, piece], axis=1).ravel()
        piece, filled = np.repeat(piece, 2), start < next_start
        start, size, piece, core = start[filled], (next_start - start)[filled], piece[filled], core[filled]
        end = start + size + LENGTH - 1
        # Three names of 64 bytes cover a run, which is 136 bytes long at most.
        run = _pair(_pair(names[start], names[np.minimum(start + 64, end - 64)]), names[end - 64])
        run = _pair(run, (1000 * size + piece - start).astype(np.uint64))
        found.append(np.stack([start + base, size, names[core].view(np.int64), run.view(np.int64)]))
    return np.concatenate(found, axis=1)


def runs_of_texts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The `elected_runs` of all `texts`, and the number of the text each is in. Short texts are joined, which saves time."""
    data = [t.encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(d) for d in data])
    begins = np.append(0, ends[:-1])
    found, first = [], 0
    while first < len(data):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + JOINED, side="right")))
        runs = elected_runs(b"".join(data[first:last]), ends[first:last] - begins[first])
        runs[0] += begins[first]
        found.append(runs)
        first = last
    runs = np.concatenate(found, axis=1)
    text = np.searchsorted(ends, runs[0], side="right")
    runs[0] -= begins[text]
    return runs, text


def _list_cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            runs, _ = runs_of_texts(batch["text"].iloc[at : at + 500])
            yield pd.DataFrame({"core": runs[2]})


def _list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            (start, size, core, run), text = runs_of_texts(part["text"])
            doc_id = part["doc_id"].to_numpy(dtype=np.int64)[text]
            yield pd.DataFrame({"doc_id": doc_id, "start": start, "size": size, "core": core, "run": run})


def string_names(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Names of the LENGTH-byte strings of `data` at the ascending `starts`."""
    found = [np.zeros(0, dtype=np.int64)]
    for base in range(0, len(data) - LENGTH + 1, STRETCH):
        here = starts[np.searchsorted(starts, base) : np.searchsorted(starts, base + STRETCH)] - base
        if len(here):
            _, names = _names(data[base : base + STRETCH + LENGTH - 1])
            found.append(_pair(names[here], names[here + LENGTH - 64]).view(np.int64))
    return np.concatenate(found)


def _list_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at : at + 200]
            starts = [np.sort(np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in runs])) for runs in part["runs"]]
            names = [string_names(t.encode("utf-8", "replace"), s) for t, s in zip(part["text"], starts, strict=True)]
            doc_id = np.repeat(part["doc_id"].to_numpy(dtype=np.int64), [len(s) for s in starts])
            yield pd.DataFrame({"doc_id": doc_id, "start": np.concatenate(starts), "string": np.concatenate(names)})


def _report(doc_id: int, text: str | None, repeated: list, first: list) -> tuple:
    data = (text or "").encode("utf-8", "replace")
    starts = np.zeros(len(data) + 1, dtype=bool)
    for run in repeated:
        starts[run["start"] : run["start"] + run["size"]] = True
    starts[np.asarray(first, dtype=np.int64)] = False
    at = np.flatnonzero(starts)
    edges = np.bincount(at, minlength=len(data) + LENGTH + 1) - np.bincount(at + LENGTH, minlength=len(data) + LENGTH + 1)
    removed = np.cumsum(edges)[: len(data)] > 0
    turns = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2)
    kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
    spans = [{"start": int(a), "end": int(b)} for a, b in turns]
    return doc_id, len(data), int(removed.sum()), len(turns), sha256(kept).hexdigest(), spans


def _report_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    for batch in batches:
        rows = [
            _report(doc_id, text, [] if repeated is None else repeated, [] if first is None else first)
            for doc_id, text, repeated, first in zip(*(batch[c] for c in ("doc_id", "text", "repeated", "first")), strict=True)
        ]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): what was removed, as byte spans, and a digest of what is left."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = fresh_dir(spark, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return store_step(df, f"{folder}/{name}")

    def place() -> Column:
        """Orders runs and strings by document and start; one number, unlike a struct, is aggregated by hashing."""
        return F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("start")

    long_enough = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    runs = long_enough.mapInPandas(_list_runs, RUN_SCHEMA)
    cores = long_enough.select("text").mapInPandas(_list_cores, "core long")
    recurring = stored(cores.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "recurring")
    likely = flag_likely_members(runs, "core", recurring, maps=2048).where("likely").drop("likely")
    shared = stored(likely, "shared")

    firsts = stored(shared.groupBy("core", "run").agg(F.min(place()).alias("first")), "firsts")
    contested = firsts.groupBy("core").agg((F.count("*") > 1).alias("contested"))
    judged = (
        shared.join(firsts.join(contested, "core"), ["core", "run"])
        .withColumn("copy", place() != F.col("first"))
        .where("copy or contested")
        .select("doc_id", "start", "size", "copy")
    )
    judged = stored(judged, "judged")

    open_runs = judged.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    open_docs = flag_likely_members(long_enough, "doc_id", judged.where("not copy").select("doc_id")).where("likely")
    strings = open_docs.join(open_runs, "doc_id").select("doc_id", "text", "runs")
    strings = strings.mapInPandas(_list_strings, "doc_id long, start int, string long")
    first_strings = strings.groupBy("string").agg(F.min(place()).alias("first"))
    first_doc = F.floor(F.col("first") / (1 << 32)).cast("long")
    first_strings = first_strings.select(
        first_doc.alias("doc_id"), F.pmod("first", F.lit(1 << 32)).cast("int").alias("start"), F.lit(0).alias("size")
    )
    first_strings = stored(first_strings, "first_strings")

    # A string of a judged run is repeated unless it is listed as a first one.
    marks = (
        judged.select("doc_id", "start", "size")
        .unionByName(first_strings)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("size") > 0, F.struct("start", "size"))).alias("repeated"),
            F.collect_list(F.when(F.col("size") == 0, F.col("start"))).alias("first"),
        )
    )
    flagged = flag_likely_members(docs, "doc_id", judged.select("doc_id"))
    touched = flagged.where("likely").join(marks, "doc_id", "left").select("doc_id", "text", "repeated", "first")
    nothing = [F.lit(None).cast(marks.schema[c].dataType).alias(c) for c in ("repeated", "first")]
    whole = flagged.where("not likely").select("doc_id", "text", *nothing)
    return touched.unionByName(whole).mapInPandas(_report_batches, REPORT_SCHEMA)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages that stand earlier in the corpus are removed."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return find_repeated_passages(docs).drop("spans")
