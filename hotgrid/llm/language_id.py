"""Language identification by words first, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language. An
unseen word is scored by its longest character n-grams that were seen: all
5-grams first, then 4-grams, and so on down to single characters, word borders
included. A document's language has the highest sum over its words.

Training counts words and n-grams with Spark over a bounded sample of labelled
documents (`sample_rows` per language, picked by a hash of the id, so a language
with fewer documents gives all of them). Prediction reads every whole text once,
without a shuffle.

Defined results: a text that is null or holds no letter is `und` with score 0;
a text of unknown letters only gets the most frequent training language; with no
labelled rows at all every text is `und`. Rows are scored one by one, so repeated
rows give repeated results, and columns besides id, text and language are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.words import WordScores, is_held_out, read_corpus_table

LETTERS = re.compile(r"[^\W\d_]+")
WHOLE_WORD = 0
LONGEST_GRAM = 5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """`rows[order][gram]` is a row of `scores`, a log frequency per language; order 0 is the whole word."""

    languages: list[str]
    priors: np.ndarray
    rows: list[dict[str, int]]
    scores: np.ndarray

    def word_score(self, word: str) -> np.ndarray:
        known = self.rows[WHOLE_WORD].get(word)
        if known is not None:
            return self.scores[known]
        for order in range(LONGEST_GRAM, 0, -1):
            rows = self.rows[order]
            hits = [rows[g] for g in _grams(word, order) if g in rows]
            if hits:
                return self.scores[hits].sum(axis=0) / len(hits)
        return np.zeros(len(self.languages))

    def word_scores(self, words: list[str]) -> np.ndarray:
        return np.stack([self.word_score(w) for w in words])


def _grams(word: str, order: int) -> list[str]:
    padded = f"<{word}>" if order > 1 else word
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for text in texts if text for w in LETTERS.findall(text.lower()))
            counts = {(WHOLE_WORD, w): n for w, n in words.items()}
            grams: Counter = Counter()
            for word, n in words.items():
                for order in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, order):
                        grams[order, gram] += n
            counts.update(grams)
            keys = list(counts)
            yield pd.DataFrame(
                {"ord": [k[0] for k in keys], "gram": [k[1] for k in keys], "lang": lang, "n": list(counts.values())}
            )


def train_language_model(labelled: DataFrame, sample_rows: int = 1500, min_count: int = 3) -> LanguageModel:
    """Learn from `labelled` (doc_id, text, lang); about `sample_rows` documents of each language are read.

    Words and n-grams seen fewer than `min_count` times are left to the back-off.
    The counts brought to the driver are bounded by the sample, not by the corpus.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), [{} for _ in range(LONGEST_GRAM + 1)], np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_rows / sizes[lang])])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000
    counts = (
        labelled.where(picked)
        .select("text", "lang")
        .mapInPandas(_count_grams, "ord int, gram string, lang string, n long")
        .groupBy("ord", "gram")
        .agg(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)])
        .where(sum(F.col(f"n{i}") for i in range(len(languages))) >= min_count)
        .toPandas()
    )
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    scores = np.zeros((len(counts), len(languages)))
    for order, part in counts.groupby("ord"):
        n = part[[f"n{i}" for i in range(len(languages))]].to_numpy(dtype=np.float64)
        scores[part.index] = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n)))
        rows[order] = dict(zip(part["gram"], part.index.tolist(), strict=True))
    total = np.array([sizes[lang] for lang in languages], dtype=np.float64)
    return LanguageModel(languages, np.log(total / total.sum()), rows, scores)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id, lang_pred, score` for every row of `docs` (doc_id, text); score is the posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        cache = WordScores(model.word_scores, len(model.languages))
        for batch in batches:
            cache.reset_if_full()
            found = [_best_language(text, model, cache) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def _best_language(text: str | None, model: LanguageModel, cache: WordScores) -> tuple[str, float]:
    words = LETTERS.findall(text.lower()) if text else []
    if not model.languages or not any(c.isalpha() for w in words for c in w):
        return UNKNOWN, 0.0
    total = model.priors + cache.rows_of(words).sum(axis=0)
    odds = np.exp(total - total.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a fifth of the documents held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = train_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
