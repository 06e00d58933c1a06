"""Toxicity scores from a sparse linear model over hashed word patterns.

The model is a logistic regression fitted with FTRL-proximal steps: every
coordinate has its own learning rate, and the L1 term keeps weights of rare or
uninformative patterns at exactly zero.  What is sent to the executors is the
short list of non-zero weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import one_row_per_id
from .words import PUNCTUATION, mix, word_hashes

#: Patterns are hashed to 2**HASH_BITS coordinates.
HASH_BITS = 20
#: Lengths of the beginnings that a word also counts by.
STEM_BYTES = (5, 7)
#: Labelled documents that the model is fitted on, at most; the ones with the smallest hashed ids are used.
TRAINING_DOCS = 10_000


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights of a logistic regression; an absent pattern weighs nothing."""

    bias: float
    places: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << HASH_BITS, dtype=np.float32)
        table[self.places] = self.weights
        return table


def patterns(text: str | None) -> np.ndarray:
    """Coordinates of a text's words, word pairs, and pairs with one word between; repeats included.

    Case and attached punctuation don't matter, and a word also counts by its
    beginnings, which inflected and compound forms share.
    """
    data = (text or "").encode().lower()
    w = word_hashes(data, PUNCTUATION)
    pairs = [w[:-gap] * np.uint64(3) + w[gap:] + np.uint64(gap) for gap in (1, 2) if len(w) > gap]
    stems = [word_hashes(data, PUNCTUATION, letters) + np.uint64(letters) for letters in STEM_BYTES]
    return (mix(np.concatenate([w, *pairs, *stems])) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 4.0, l2: float = 0.0, epochs: int = 4) -> SparseModel:
    """Fit on sets of distinct coordinates and 0/1 labels; the examples are visited in order, ``epochs`` times."""
    n, z = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)
    bias = np.int32(1 << HASH_BITS)

    def weights(at):
        shrunk = np.maximum(np.abs(z[at]) - np.where(at == bias, 0, l1), 0) * np.sign(z[at])
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for places, label in zip(examples, labels):
            at = np.append(places, bias)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(len(z)))
    places = np.flatnonzero(w[:-1])
    return SparseModel(float(w[-1]), places.astype(np.int32), w[places].astype(np.float32))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> SparseModel:
    """Fit the model on at most ``max_docs`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); null labels and ids are ignored
    and repeated ones count once.  Without labels every text scores 0.  The
    model is fitted in one task, and only its weights come to the driver.
    """
    known = one_row_per_id(labels.where(F.col("toxic").isNotNull()), "doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [np.unique(patterns(t)).astype(np.int32).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "toxic": b["toxic"], "places": found})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((int(draw), int(i), int(toxic), places) for b in batches
                      for draw, i, toxic, places in zip(mix(b["doc_id"].to_numpy().astype(np.uint64)), b["doc_id"], b["toxic"], b["places"]))
        if rows:
            model = fit_ftrl([np.frombuffer(r[3], np.int32) for r in rows], np.array([r[2] for r in rows]))
            yield pd.DataFrame({"bias": [model.bias], "places": [model.places.tobytes()], "weights": [model.weights.tobytes()]})

    examples = texts.mapInPandas(encode, "doc_id bigint, toxic int, places binary")
    found = examples.repartition(1).mapInPandas(fit, "bias double, places binary, weights binary").collect()
    if not found:
        return SparseModel(-30.0, np.zeros(0, np.int32), np.zeros(0, np.float32))
    return SparseModel(found[0].bias, np.frombuffer(found[0].places, np.int32), np.frombuffer(found[0].weights, np.float32))


def score_texts(texts: pd.Series, model: SparseModel) -> pd.Series:
    """The model's probability that each text is toxic; every pattern counts once in a text."""
    table, totals = model.dense(), []
    for text in texts:
        at = patterns(text)
        totals.append(model.bias + float(table[np.unique(at[table[at] != 0])].sum()))
    return pd.Series(1 / (1 + np.exp(-np.clip(totals, -30, 30))))


def toxicity_scores_frame(docs: DataFrame, model: SparseModel) -> DataFrame:
    """(doc_id, score): the probability that a text is toxic, from its whole text.

    Null and empty texts get the score of a text without any pattern.  Each
    row is scored by itself, so repeated rows and null ids come back as they
    are; other columns are ignored, and no rows give no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return score_texts(texts, sent.value)

    return docs.select("doc_id", score("text").alias("score"))


def keep_below(docs: DataFrame, model: SparseModel, limit: float) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more; all columns pass through unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return score_texts(texts, sent.value)

    return docs.where(score("text") < limit)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labelled ones outside the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scores = toxicity_scores_frame(docs, train_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
