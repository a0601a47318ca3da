"""Packing of documents into training sequences of fixed capacity.

Only the lengths matter for packing, and there are at most `capacity` different
ones, so the whole instance is a table of counts per length, however many
documents there are. It is solved in two steps:

1. Reduction after Martello and Toth, from the longest pieces down: a piece and its
   companion are fixed for good when no other companions could be better. That is so
   when nothing else fits, when the two fill the sequence, when only one companion can
   ever fit and it is the longest possible, or when at most two can fit and one piece
   is as long as the best pair. Each step fixes as many equal sequences as there are.
2. Best-fit decreasing packs what remains.

The solution is a list of patterns: so many sequences holding these lengths. The
k-th piece of a length takes the k-th place its length has in the patterns. To
number the pieces without bringing a common length into one task, tasks number
their own pieces while they write them, and offsets per task are summed up after.

Defined results: a null or empty text is its end id alone; repeated doc_ids are
packed like any others; an empty table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.token_files import encoded_documents, pack_ids
from hotgrid.llm.words import read_corpus_table
from hotgrid.sources.storage import fresh_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task long, nth long"
Pattern = tuple[int, tuple[int, ...]]


def _dominant_set(counts: Counter, order: list[int], length: int, capacity: int) -> tuple[int, ...] | None:
    """A set with one piece of `length` that dominates all others holding such a piece, or None if none is known."""
    room = capacity - length
    # Three pieces of a length behave like any more of them here.
    spare = [k for k in order[: bisect_right(order, room)] for _ in range(min(3, counts[k] - (k == length)))]
    if not spare:
        return (length,)
    if spare[-1] == room or sum(spare[:2]) > room or len(spare) == 1:
        return length, spare[-1]
    if sum(spare[:3]) > room or len(spare) == 2:
        low, high, best_pair = 0, len(spare) - 1, 0
        while low < high:
            if spare[low] + spare[high] > room:
                high -= 1
            else:
                best_pair = max(best_pair, spare[low] + spare[high])
                low += 1
        if spare[-1] >= best_pair:
            return length, spare[-1]
    return None


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack `counts` pieces per length into few sequences: (how many, lengths in each)."""
    left = Counter({length: n for length, n in counts.items() if n})
    order = sorted(left)
    patterns: list[Pattern] = []
    for length in reversed(order.copy()):
        while left[length] and (lengths := _dominant_set(left, order, length, capacity)):
            need = Counter(lengths)
            sets = min(left[k] // n for k, n in need.items())
            patterns.append((sets, lengths))
            for k, n in need.items():
                left[k] -= sets * n
                if not left[k]:
                    order.remove(k)

    open_bins: dict[int, Counter] = {}  # room left -> lengths held -> how many such sequences
    rooms: list[int] = []
    for length in reversed(order):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                held, bins = next(iter(open_bins[room].items()))
                used = min(n, bins)
                open_bins[room][held] -= used
                if not open_bins[room][held]:
                    del open_bins[room][held]
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.pop(at)
                each = 1
            else:  # new sequences; each takes as many equal pieces as fit
                room, held = capacity, ()
                each = min(n, capacity // length)
                used = n // each
            n -= used * each
            room -= length * each
            if room not in open_bins:
                open_bins[room] = Counter()
                insort(rooms, room)
            open_bins[room][held + (length,) * each] += used
    return patterns + [(n, held) for group in open_bins.values() for held, n in group.items()]


def write_pieces(
    docs: DataFrame, folder: str, capacity: int, vocabulary: str = "byte_bpe_50k.json", end_id: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode `docs` (doc_id, text) and cut their ids to pieces of at most `capacity`; returns the stored table.

    Only the first piece of a document may be shorter. `nth` numbers the pieces
    of one length within one task.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        task = TaskContext.get().partitionId()
        columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        for doc_ids, encoded in encoded_documents(batches, vocabulary, end_id, tokenizer_dir):
            rows = []
            for doc_id, ids in zip(doc_ids, encoded, strict=True):
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[start:end]
                    nth = seen[end - start]
                    seen[end - start] += 1
                    rows.append((doc_id, piece, start, end - start, crc32(part.astype("<u4")), pack_ids(part), task, nth))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    return docs.sparkSession.read.schema(PIECE_SCHEMA).parquet(f"{folder}/pieces")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` without their ids, with `sequence_id` and `offset`; `task, length, nth` identify a piece."""
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length, the places it has in the patterns: a run of equal places per row.
    places: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for n, lengths in pack_lengths(counts, capacity):
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in places.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(tables)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences, offsets = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            rank = (batch["base"] + batch["nth"]).to_numpy()
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                firsts, first_sequence, offset = shared.value[int(length)]
                run = np.searchsorted(firsts, rank[mine], side="right") - 1
                sequences[mine] = first_sequence[run] + rank[mine] - firsts[run]
                offsets[mine] = offset[run]
            yield batch.drop(columns="base").assign(sequence_id=sequences, offset=offsets)

    slim = pieces.drop("ids").join(bases, ["task", "length"])
    return slim.select("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "base").mapInPandas(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long, sequence_id long, offset long",
    )


def packed_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """`sequence_id, parts`: the pieces of each sequence in order, ids as in `pack_ids`.

    A sequence holds at most `capacity` ids, so its group is small whatever the corpus.
    """
    parts = placed.join(pieces.select("task", "length", "nth", "ids"), ["task", "length", "nth"])
    return parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))


def pack_table(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all rows of `docs` (doc_id, text) into as few sequences as possible; one row per piece."""
    pieces = write_pieces(docs, fresh_dir(docs.sparkSession, "packing"), capacity, tokenizer_dir=tokenizer_dir)
    return place_pieces(pieces, capacity).drop("task", "nth")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return pack_table(read_corpus_table(spark, data_dir, "documents", "doc_id", "text"))
