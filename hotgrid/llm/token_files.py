"""Compressed token-id files: rANS-coded blocks that decode independently.

All blocks share one static frequency table, counted over every token of the
corpus and stored once beside the files. A block holds whole documents. Its ids
are dealt over LANES interleaved coder states, which numpy advances together.
The stored directory gives each block's file, position and checksum: these are
the checkpoints from which any task can decode, and a damaged block is noticed.

The coder is a range asymmetric numeral system with 64-bit states that move 32
bits at a time. Frequencies are scaled to sum to 2**SCALE_BITS, and every id
that occurs keeps at least one slot, so every text survives the round trip.

Texts are encoded once into a staged table, their ids counted on the way; the files
are written from that table. Files follow ascending doc_id: the staged ids, not the
texts, are range-partitioned and sorted.

Defined results: a null or empty text is stored as the end id alone; repeated
doc_ids give one stored document per row, in no set order among themselves; null
doc_ids come first; an empty table gives an empty directory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.files import new_file, open_store, read_range
from hotgrid.llm.token_ids import worker_encoder
from hotgrid.llm.words import read_corpus_table
from hotgrid.sources.storage import fresh_dir

SCALE_BITS = 18
LANES = 2048
BLOCK_TOKENS = 1 << 19
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
NULL_ID = np.iinfo(np.int64).min
DIRECTORY_SCHEMA = "file string, offset long, length long, checksum long, first_doc long, first_token long, tokens long"
TOKENS_SCHEMA = "doc_id long, ids binary, id_counts binary"


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """`counts` per id scaled to sum to 2**SCALE_BITS, at least 1 for each id that occurs."""
    total, size = counts.sum(), 1 << SCALE_BITS
    if not total:
        return counts.astype(np.uint64)
    if np.count_nonzero(counts) > size:
        raise ValueError(f"more than {size} distinct ids; raise SCALE_BITS")
    scaled = np.where(counts > 0, np.maximum(1, counts * (size / total)).astype(np.int64), 0)
    while (excess := int(scaled.sum()) - size) > 0:  # take from the ids with the most slots
        room = np.where(scaled > 1, scaled - 1, 0)
        scaled -= np.minimum(room, np.ceil(room * (excess / room.sum())).astype(np.int64))
    scaled[scaled.argmax()] += size - scaled.sum()
    return scaled.astype(np.uint64)


def encode_ids(ids: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Lane states, then 32-bit words in the order a decoder takes them."""
    starts = np.cumsum(frequencies) - frequencies
    state = np.full(LANES, LOW, dtype=np.uint64)
    words = []
    for begin in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        row = ids[begin : begin + LANES]
        frequency, x = frequencies[row], state[: len(row)]
        full = x >= frequency << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        quotient = x // frequency
        state[: len(row)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * frequency) + starts[row]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_ids(data: bytes, count: int, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The `count` ids of a block; `slots` maps each of the 2**SCALE_BITS slots to its id."""
    starts = np.cumsum(frequencies) - frequencies
    state = np.frombuffer(data, "<u8", LANES).copy()
    words = np.frombuffer(data, "<u4", offset=8 * LANES)
    out = np.empty(count, dtype=np.uint32)
    mask, position = np.uint64((1 << SCALE_BITS) - 1), 0
    for begin in range(0, count, LANES):
        x = state[: min(LANES, count - begin)]
        slot = x & mask
        row = slots[slot]
        out[begin : begin + LANES] = row
        x = frequencies[row] * (x >> np.uint64(SCALE_BITS)) + slot - starts[row]
        empty = np.flatnonzero(x < LOW)
        x[empty] = (x[empty] << WORD) | words[position : position + len(empty)]
        position += len(empty)
        state[: len(x)] = x
    return out


def slot_table(frequencies: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))


def pack_ids(ids: np.ndarray) -> bytes:
    """The ids of one document behind their width: two bytes each where they fit, else four."""
    width = 2 if ids.dtype.itemsize == 2 or not len(ids) or ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}", copy=False).tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1)


def encoded_documents(
    batches: Iterator[pd.DataFrame], vocabulary: str, end_id: int, tokenizer_dir: str | None
) -> Iterator[tuple[pd.Series, list[np.ndarray]]]:
    """The doc_ids of some rows of `batches` (doc_id, text) at a time, and the ids of each, `end_id` appended."""
    encoder = worker_encoder(tokenizer_dir, vocabulary)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            yield part["doc_id"], [np.append(i, i.dtype.type(end_id)) for i in encoder.encode(part["text"].tolist())]


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, tokenizer_dir: str | None = None) -> DataFrame:
    """`doc_id, ids, id_counts` of every row of `docs` (doc_id, text); ids as in `pack_ids`, `end_id` appended.

    One more row per task, without ids, holds in `id_counts` how often the task met each id.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(0, dtype=np.int64)
        for doc_ids, ids in encoded_documents(batches, vocabulary, end_id, tokenizer_dir):
            counts = np.bincount(np.concatenate(ids), minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
            yield pd.DataFrame({"doc_id": doc_ids.to_numpy(), "ids": [pack_ids(i) for i in ids], "id_counts": None})
        yield pd.DataFrame({"doc_id": [None], "ids": [None], "id_counts": [totals.astype("<i8").tobytes()]})

    return docs.select("doc_id", "text").mapInPandas(encode, TOKENS_SCHEMA)


def _sum_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for packed in batch["id_counts"]:
            counts = np.frombuffer(packed, "<i8")
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"id": used, "n": counts[used]})


def write_token_files(tokens: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Write `tokens`, as `tokenize` gives them, under `folder`; returns the stored directory and the frequency table."""
    spark = tokens.sparkSession
    tokens.write.option("compression", "zstd").parquet(f"{folder}/staged")
    stored = spark.read.schema(TOKENS_SCHEMA).parquet(f"{folder}/staged")
    staged = stored.where(F.col("ids").isNotNull()).select("doc_id", "ids")
    per_task = stored.where(F.col("id_counts").isNotNull()).select("id_counts")
    counts = per_task.mapInPandas(_sum_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    dense = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    dense[counts["id"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    frequencies = scale_frequencies(dense)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(dense)), "frequency": frequencies.astype(np.int64)})).coalesce(
        1
    ).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        file = new_file(f"{folder}/tokens", ".rans")
        store, path = open_store(file)
        rows, doc_ids, docs, held, position, first = [], [], [], 0, 0, 0
        with store.open_output_stream(path, compression=None) as out:

            def close_block() -> None:
                nonlocal position, first, held
                heads = np.array([[NULL_ID if pd.isna(d) else d, len(i)] for d, i in zip(doc_ids, docs, strict=True)], dtype="<i8")
                index = zlib.compress(heads.tobytes())
                block = len(index).to_bytes(8, "little") + index + encode_ids(np.concatenate(docs), shared.value)
                out.write(block)
                rows.append((file, position, len(block), zlib.crc32(block), int(heads[0, 0]), first, held))
                position, first, held = position + len(block), first + held, 0
                doc_ids.clear()
                docs.clear()

            while batch is not None:
                for doc_id, packed in zip(batch["doc_id"], batch["ids"], strict=True):
                    doc_ids.append(doc_id)
                    docs.append(unpack_ids(packed))
                    held += len(docs[-1])
                    if held >= BLOCK_TOKENS:
                        close_block()
                batch = next(batches, None)
            if docs:
                close_block()
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIRECTORY_SCHEMA.split(", ")])

    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, DIRECTORY_SCHEMA).write.parquet(f"{folder}/directory")
    return spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{folder}/directory"), frequencies


def read_token_files(directory: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """`doc_id, file, first_token, ids` of every stored document; ids are 32-bit little-endian bytes."""
    spark = directory.sparkSession
    shared = spark.sparkContext.broadcast(frequencies)
    tasks = max(1, min(directory.count(), 4 * spark.sparkContext.defaultParallelism))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = slot_table(shared.value)
        for batch in batches:
            for b in batch.itertuples():
                block = read_range(b.file, b.offset, b.length)
                if zlib.crc32(block) != b.checksum:
                    raise ValueError(f"damaged block at {b.offset} of {b.file}")
                size = int.from_bytes(block[:8], "little")
                heads = np.frombuffer(zlib.decompress(block[8 : 8 + size]), "<i8").reshape(-1, 2)
                ids = decode_ids(block[8 + size :], b.tokens, shared.value, slots)
                ends = np.cumsum(heads[:, 1])
                yield pd.DataFrame(
                    {
                        "doc_id": pd.Series(heads[:, 0], dtype="Int64").mask(heads[:, 0] == NULL_ID),
                        "file": b.file,
                        "first_token": b.first_token + ends - heads[:, 1],
                        "ids": [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, heads[:, 1], strict=True)],
                    }
                )

    return directory.repartition(tasks).mapInPandas(read, "doc_id long, file string, first_token long, ids binary")


def token_positions(directory: DataFrame) -> DataFrame:
    """`file, file_start`: the ids stored in all files before each one, in order of doc_id."""
    files = directory.groupBy("file").agg(F.min("first_doc").alias("first_doc"), F.sum("tokens").alias("tokens"))
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into token files, read them back and report each document's place and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    tokens = tokenize(docs, "word_bpe_49k.json", end_id=1, tokenizer_dir=tokenizer_dir)
    directory, frequencies = write_token_files(tokens, fresh_dir(spark, "token-files"))
    stored = read_token_files(directory, frequencies)
    return stored.join(token_positions(directory), "file").select(
        "doc_id",
        (F.col("file_start") + F.col("first_token")).alias("start"),
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
