"""Finds benchmark items that stand in documents, word for word or with small edits.

A test item may differ from its copy by as many edits as its error budget allows
(`error_rate` of its length). Cut into one piece more than that, at least one piece
must stand in the copy unchanged. One automaton finds the pieces of all items in a
single pass over each text. Around every hit the whole item is compared with
Myers' bit-parallel edit distance, which advances one text character per step for
all characters of the item at once.

Texts are compared in lower case with each run of white space as one space.

The benchmark is the stated query set: it goes to the tasks in blocks of at most
`block_chars` characters, and every block meets all documents. Documents are never
shuffled.

Defined results: null and blank items match nothing; null and blank texts contain
nothing; repeated items and documents are each reported; an item found several
times in a document is reported once, where it fits best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.words import read_corpus_table

MATCH_SCHEMA = "doc_id long, item_id long, edits int, start int, end int"


def normalized(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def closest_occurrence(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between `item` and any substring of `text`, and where the first such substring ends."""
    size = len(item)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    mask, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, edits = mask, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up = falls | ~(horizontal | rises) & mask
        down = rises & horizontal
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
            if edits < best[0]:
                best = (edits, end)
        up, down = up << 1 & mask, down << 1 & mask
        rises = down | ~(vertical | up) & mask
        falls = up & vertical
    return best


class ItemFinder:
    """Searches texts for all `items` (item_id, normalized text) at once."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item_id, text, int(len(text) * error_rate)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """`item_id, edits, start, end` of every item within its budget, where it fits best."""
        places: dict[int, set[int]] = {}
        for last, (length, uses) in self.automaton.iter(text):
            for number, start in uses:
                places.setdefault(number, set()).add(last + 1 - length - start)
        found = []
        for number, begins in places.items():
            item_id, item, budget = self.items[number]
            exact = text.find(item)
            if exact >= 0:
                found.append((item_id, 0, exact, exact + len(item)))
                continue
            best, reach = None, -1
            for begin in sorted(begins):
                if begin <= reach:  # the last comparison covered this place as well
                    continue
                reach = begin + budget
                low = max(0, begin - budget)
                edits, end = closest_occurrence(item, text[low : begin + len(item) + 2 * budget])
                if edits <= budget and (best is None or edits < best[0]):
                    back = closest_occurrence(item[::-1], text[low : low + end][::-1])[1]
                    best = (edits, low + end - back, low + end)
            if best:
                found.append((item_id, *best))
        return found


def _search_batches(batches: Iterator[pd.DataFrame], shared, error_rate: float) -> Iterator[pd.DataFrame]:
    finder = ItemFinder(shared.value, error_rate)
    for batch in batches:
        rows = [
            (doc_id, *match)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
            for match in finder.search(normalized(text))
        ]
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start", "end"]).astype(
            {"doc_id": "Int64", "item_id": "Int64"}
        )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, block_chars: int = 20_000_000
) -> DataFrame:
    """Every item of `benchmark` (item_id, text) that stands in a row of `docs` (doc_id, text); see MATCH_SCHEMA.

    `start` and `end` are positions in the normalized text.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // block_chars + 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = benchmark.where(block_of == block).select("item_id", "text").collect()
        items = [(r["item_id"], text) for r in rows if (text := normalized(r["text"]))]
        if items:
            search = partial(_search_batches, shared=spark.sparkContext.broadcast(items), error_rate=error_rate)
            found.append(docs.select("doc_id", "text").mapInPandas(search, MATCH_SCHEMA))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], MATCH_SCHEMA)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return find_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark", "item_id", "text"))
