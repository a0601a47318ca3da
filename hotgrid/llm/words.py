"""Helpers shared by the text operators: corpus tables, held-out folds and per-word score tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CACHED_WORDS = 400_000
SCORED_TOGETHER = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The listed columns of table `name` in folder `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents no model may learn from: crc32 of the id's decimal text is divisible by `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def store_step(df: DataFrame, path: str) -> DataFrame:
    """`df` written to `path` and read from there, with the shuffle files of its job freed.

    Spark deletes shuffle files once the driver's JVM collects the plans that made
    them, which may be long after a job of many steps has filled the disks.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def flag_likely_members(df: DataFrame, column: str, members: DataFrame, maps: int = 256) -> DataFrame:
    """`df` with a boolean `likely`: true wherever `column` occurs in `members`, and for few other rows.

    The values of the one-column table `members` are hashed into `maps` bit maps of
    4 kB, which are broadcast whatever the size of `members`. Before a join this
    spares the shuffle of rows that cannot match; the join itself stays exact.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(maps * 32768))

    # A map as 1,024 numbers of four bytes, so that a row looks up one number.
    number = "cast(conv(hex(substring(bits, i * 4 + 1, 4)), 16, 10) as bigint)"
    filled = (
        members.select(place(members.columns[0]).alias("place"))
        .groupBy(F.floor(F.col("place") / 32768).alias("map"))
        .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
        .select("map", F.expr(f"transform(sequence(0, 1023), i -> {number})").alias("numbers"))
    )
    held = "shiftright(numbers[cast(place % 32768 div 32 as int)], cast(24 - place % 32 div 8 * 8 + place % 8 as int)) & 1 = 1"
    return (
        df.withColumn("place", place(column))
        .withColumn("map", F.floor(F.col("place") / 32768))
        .join(F.broadcast(filled), "map", "left")
        .withColumn("likely", F.coalesce(F.expr(held), F.lit(False)))
        .drop("place", "map", "numbers")
    )


_KEPT_BETWEEN_TASKS: list[dict] = []


def keep_between_tasks(cache: dict) -> None:
    """Let `cache` outlive its task, until this worker process turns to other work."""
    _KEPT_BETWEEN_TASKS.append(cache)


def free_kept_caches() -> None:
    """Empty the caches that earlier tasks of this worker process left for their like."""
    for cache in _KEPT_BETWEEN_TASKS:
        cache.clear()


class WordScores:
    """A growing table of score vectors, each distinct word scored once when first seen.

    Word frequencies are so uneven that nearly every lookup is a plain
    dictionary hit. `reset_if_full` starts over after MAX_CACHED_WORDS words,
    which bounds the memory of a long-lived worker. `score` takes a list of words
    and returns one row for each.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int):
        free_kept_caches()
        self.score = score
        self.known: dict[str, int] = {}
        self.table = np.zeros((1024, width), dtype=np.float64)

    def rows_of(self, words: list[str]) -> np.ndarray:
        """Score vectors of `words`, one row each, in order."""
        new = list(set(words).difference(self.known))
        for at in range(0, len(new), SCORED_TOGETHER):
            self._add(new[at : at + SCORED_TOGETHER])
        rows = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        return self.table[rows]

    def _add(self, words: list[str]) -> None:
        first, end = len(self.known), len(self.known) + len(words)
        while end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[first:end] = self.score(words)
        self.known.update(zip(words, range(first, end), strict=True))

    def reset_if_full(self) -> None:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
