"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is a bag of hashed character n-grams plus the whole word. A passage
of consecutive words is the average of its n-gram vectors, and a softmax layer
on that average separates toxic from clean passages. Vectors and layer are
trained together in numpy. A misspelling unseen in training still shares most
of its n-grams with the known word, and so most of its score.

Labels belong to whole documents, while the insult may be one word in thousands.
Training therefore lets each document speak through its most toxic passage, and
a document's score is that of its most toxic passage too. Clean documents must
have no passage above the threshold, which is what keeps them.

The softmax is linear in the average, so after training each n-gram's influence
is a single number and scoring a text is a moving average over its words.

The model is fitted on at most about `sample_rows` labelled documents per class,
picked by a hash of the id. Every whole text is scored.

Defined results: a null text or one without words scores 0. Without labelled rows
of both classes nothing can be learnt and every text scores 0. Labels other than
0 and 1, null labels and labels of missing documents are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.words import SCORED_TOGETHER, WordScores, is_held_out, read_corpus_table

WORD = re.compile(r"\w+")
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
GRAM_LENGTHS = (3, 4, 5)
PASSAGE_WORDS = 6
DIMENSIONS = 12


@dataclass
class ToxicityModel:
    """`influence[bucket]` is what an n-gram adds to the log odds of its passage."""

    influence: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The mean influence of each word's n-grams, as one column."""
        buckets, counts = _gram_buckets(words)
        return (np.add.reduceat(self.influence[buckets], np.cumsum(counts) - counts) / counts)[:, None]


def _gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all `words` and of the words themselves, word by word, and how many each word has."""
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    text = "".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(text, "<u4").astype(np.uint64)
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    left = np.repeat(sizes, sizes) - place

    # One column per n-gram length, for the n-gram that begins at each character; the last is for the word.
    names = np.zeros((len(codes), len(GRAM_LENGTHS) + 1), dtype=np.uint64)
    exists = np.zeros(names.shape, dtype=bool)
    name = np.zeros(len(codes), dtype=np.uint64)
    padded = np.concatenate([codes, np.zeros(max(GRAM_LENGTHS), dtype=np.uint64)])
    for n in range(1, max(GRAM_LENGTHS) + 1):
        name = name * HASH_FACTOR + padded[n - 1 : n - 1 + len(codes)]
        if n in GRAM_LENGTHS:
            column = GRAM_LENGTHS.index(n)
            names[:, column] = name
            exists[:, column] = left >= n
    powers = np.cumprod(np.full(sizes.max(), HASH_FACTOR))
    names[starts, -1] = np.add.reduceat(codes * powers[place], starts)
    exists[starts, -1] = True
    chosen = names[exists]
    buckets = (chosen ^ (chosen >> np.uint64(32))) * HASH_FACTOR >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int32), np.add.reduceat(exists.sum(axis=1), starts)


def _passage_means(values: np.ndarray) -> np.ndarray:
    """Means over all windows of PASSAGE_WORDS values; one mean if there are fewer."""
    if len(values) <= PASSAGE_WORDS:
        return values.mean(keepdims=True)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[PASSAGE_WORDS:] - sums[:-PASSAGE_WORDS]) / PASSAGE_WORDS


def _word_association(docs: list[np.ndarray], target: np.ndarray, n_words: int) -> np.ndarray:
    """How far each word's share of toxic documents exceeds its share of clean ones, in standard errors."""
    present = []
    for label in (0, 1):
        held = [np.unique(d) for d, y in zip(docs, target, strict=True) if y == label]
        present.append(np.bincount(np.concatenate(held), minlength=n_words))
    sizes = np.bincount(target, minlength=2)
    pooled = (present[0] + present[1] + 1) / (len(docs) + 2)
    return (present[1] / sizes[1] - present[0] / sizes[0]) / np.sqrt(pooled * (1 - pooled) * (1 / sizes).sum())


def fit_subword_softmax(
    texts: list[str], labels: list[int], rounds: int = 8, steps: int = 10, rate: float = 0.3
) -> ToxicityModel | None:
    """Train on whole texts with labels 0 or 1; None if a class is missing.

    Each round picks every document's most toxic passage, at first by the word
    most associated with toxic documents and then by the model itself, and takes
    `steps` gradient steps. Passages of clean documents stay in the training set,
    so what was once mistaken for toxic is not forgotten.
    """
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in WORD.findall(t.lower())], dtype=np.int32) for t in texts]
    target = np.array([y for y, d in zip(labels, docs, strict=True) if len(d)], dtype=np.int64)
    docs = [d for d in docs if len(d)]
    if len(set(target.tolist())) < 2:
        return None
    words = list(index)
    parts = [_gram_buckets(words[at : at + SCORED_TOGETHER]) for at in range(0, len(words), SCORED_TOGETHER)]
    grams, lengths = (np.concatenate(p) for p in zip(*parts, strict=True))
    starts = np.concatenate([[0], np.cumsum(lengths)])

    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = rng.normal(0, 0.1, (2, DIMENSIONS))
    bias = np.zeros(2)
    squares = [np.full(a.shape, 1e-8) for a in (vectors, layer, bias)]
    scores = _word_association(docs, target, len(index))
    clean: list[np.ndarray] = []
    for _ in range(rounds):
        worst = [d[i : i + PASSAGE_WORDS] for d in docs for i in [int(_passage_means(scores[d]).argmax())]]
        clean += [p for p, y in zip(worst, target, strict=True) if y == 0]
        passages = clean + [p for p, y in zip(worst, target, strict=True) if y == 1]
        label = np.repeat([0, 1], [len(clean), len(passages) - len(clean)])
        class_weight = 0.5 / np.bincount(label)

        # A passage is the average of its words and a word that of its n-grams; each distinct word is averaged once.
        sizes = np.array([len(p) for p in passages])
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(passages)), sizes)
        used, word = np.unique(np.concatenate(passages), return_inverse=True)
        counts = lengths[used]
        firsts = np.cumsum(counts) - counts
        bucket = grams[np.repeat(starts[used] - firsts, counts) + np.arange(counts.sum())]
        for _ in range(steps):
            means = np.add.reduceat(vectors[bucket], firsts) / counts[:, None]
            average = np.add.reduceat(means[word], begins) / sizes[:, None]
            logits = average @ layer.T + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(label)), label] -= 1
            error *= class_weight[label][:, None]
            shares = (error / sizes[:, None])[owner]
            pulls = np.stack([np.bincount(word, shares[:, k]) for k in (0, 1)], axis=1) / counts[:, None]
            pull = np.stack([np.bincount(bucket, np.repeat(pulls[:, k], counts), BUCKETS) for k in (0, 1)], axis=1)
            gradients = (pull @ layer, error.T @ average, error.sum(axis=0))
            for array, seen, gradient in zip((vectors, layer, bias), squares, gradients, strict=True):
                seen += gradient**2
                array -= rate * gradient / np.sqrt(seen)
        influence = vectors @ (layer[1] - layer[0])
        scores = np.add.reduceat(influence[grams], starts[:-1]) / lengths
    return ToxicityModel(influence.astype(np.float32), float(bias[1] - bias[0]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500) -> ToxicityModel | None:
    """Fit on about `sample_rows` documents of each class of `labels` (doc_id, toxic), texts from `docs`."""
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, sample_rows / sizes[1]).otherwise(sample_rows / sizes[0])
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded by `sample_rows`, so its ids are broadcast and no text is shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.col("text").isNotNull())
    sample = rows.select("text", "toxic", F.xxhash64("doc_id", "text").alias("h")).toPandas().sort_values(["h", "toxic"])
    return fit_subword_softmax(sample["text"].tolist(), sample["toxic"].tolist())


def _text_score(text: str | None, model: ToxicityModel | None, cache: WordScores) -> float:
    words = WORD.findall(text.lower()) if text and model else []
    if not words:
        return 0.0
    return float(1 / (1 + np.exp(-_passage_means(cache.rows_of(words)[:, 0]).max() - model.bias)))


def _score_batches(batches: Iterator[pd.DataFrame], shared) -> Iterator[pd.DataFrame]:
    model = shared.value
    cache = WordScores(model.word_scores if model else None, 1)
    for batch in batches:
        cache.reset_if_full()
        yield batch.drop(columns="text").assign(score=[_text_score(t, model, cache) for t in batch["text"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """`doc_id, score` for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInPandas(partial(_score_batches, shared=shared), "doc_id long, score double")


def keep_clean_documents(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        cache = WordScores(model.word_scores if model else None, 1)
        for batch in texts:
            cache.reset_if_full()
            yield pd.Series([_text_score(t, model, cache) for t in batch], dtype="float64")

    return docs.where(F.pandas_udf(scores, "double")(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the documents held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels", "doc_id", "toxic")
    model = train_toxicity_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
