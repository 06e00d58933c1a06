"""Quality scores by the votes of the most similar labelled texts.

Texts are compared in a latent-semantic space: counts of their words, and of
how the words are written, are weighted by rarity and projected on the leading
singular vectors of the labelled texts.  The labelled vectors are few and
short, so every executor holds all of them, and each text is compared with
every one, a block of texts at a time.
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
from .toxicity import held_out
from .words import mix, word_hashes

#: Terms are hashed to 2**TERM_BITS coordinates, and those projected on this many latent ones.
TERM_BITS, LATENT = 11, 64
#: Nearest labelled texts that vote.
NEIGHBOURS = 15
#: Labelled documents that are kept, at most; the ones with the smallest hashed ids.
TRAINING_DOCS = 10_000
#: Texts compared with the labelled vectors at a time.
BLOCK = 256


def _written_as() -> bytes:
    """A translation of bytes to classes: capital, other letter, digit; white space and punctuation stand for themselves."""
    classes = bytearray(range(256))
    for c in range(256):
        if chr(c).isdigit() and c < 128:
            classes[c] = ord("0")
        elif c >= 128 or chr(c).isalpha():
            classes[c] = ord("A") if 65 <= c <= 90 else ord("a")
    return bytes(classes)


_CLASSES = _written_as()


def term_counts(text: str | None) -> np.ndarray:
    """Dampened counts of a text's terms by hashed coordinate, with length 1; zeros for a text without words.

    Terms are the lower-cased words, the shape of each word (``Word,`` and
    ``No,`` are both ``Aa,``), pairs of neighbouring shapes, and whether a word
    repeats one of the two before it.
    """
    data = (text or "").encode()
    words = word_hashes(data.lower())
    if not len(words):
        return np.zeros(1 << TERM_BITS, dtype=np.float32)
    codes = np.frombuffer(data.translate(_CLASSES), dtype=np.uint8)
    shapes = word_hashes(codes[np.append(True, codes[1:] != codes[:-1])].tobytes()) + np.uint64(1)
    repeats = np.zeros(len(words), dtype=np.uint64)
    for gap in (1, 2):
        repeats[gap:] |= (words[gap:] == words[:-gap]).astype(np.uint64)
    found = mix(np.concatenate([words, shapes, shapes[:-1] * np.uint64(3) + shapes[1:], repeats])) >> np.uint64(64 - TERM_BITS)
    counts = np.log1p(np.bincount(found.astype(np.int64), minlength=1 << TERM_BITS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LabelledSpace:
    """The projection of term counts on latent coordinates, and the labelled texts there."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """For each row of term counts, the mean label of its nearest labelled texts, weighted by their cosines.

        Texts without words, or without a similar labelled text, get the mean of all labels.
        """
        mean = self.labels.mean() if len(self.labels) else 0.5
        k = min(neighbours, len(self.labels))
        if not k:
            return np.full(len(counts), mean)
        near = _unit(counts @ self.projection) @ self.vectors.T
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64)
        total = weights.sum(axis=1)
        return np.where(total > 1e-9, (weights * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-9), mean)


def fit_space(counts: np.ndarray, labels: np.ndarray, latent: int = LATENT) -> LabelledSpace:
    """Weight terms by rarity among the labelled texts and keep the ``latent`` leading singular vectors."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = counts * rarity
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = rarity[:, None] * directions[:, -latent:].astype(np.float32)
    return LabelledSpace(projection, _unit(counts @ projection), labels.astype(np.float64))


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LabelledSpace:
    """The labelled space of at most ``max_docs`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1); null labels and ids are
    ignored and repeated ones count once.  Without labels every text scores
    0.5.  The space is fitted in one task, and only it comes to the driver.
    """
    known = one_row_per_id(labels.where(F.col("quality").isNotNull()), "doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "counts": [term_counts(t).astype(np.float16).tobytes() for t in b["text"]]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((int(i), int(quality), counts) for b in batches for i, quality, counts in zip(b["doc_id"], b["quality"], b["counts"]))
        if rows:
            counts = np.frombuffer(b"".join(r[2] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
            space = fit_space(counts, np.array([r[1] for r in rows]))
            yield pd.DataFrame({"projection": [space.projection.tobytes()], "vectors": [space.vectors.tobytes()], "labels": [space.labels.tobytes()]})

    examples = texts.mapInPandas(encode, "doc_id bigint, quality int, counts binary")
    found = examples.repartition(1).mapInPandas(fit, "projection binary, vectors binary, labels binary").collect()
    if not found:
        return LabelledSpace(np.zeros((1 << TERM_BITS, LATENT), np.float32), np.zeros((0, LATENT), np.float32), np.zeros(0))
    projection, vectors = (np.frombuffer(x, np.float32).reshape(-1, LATENT) for x in (found[0].projection, found[0].vectors))
    return LabelledSpace(projection, vectors, np.frombuffer(found[0].labels))


def quality_scores_frame(docs: DataFrame, space: LabelledSpace) -> DataFrame:
    """(doc_id, score): the weighted share of good texts among the labelled ones most similar to each whole text.

    Null texts and texts without words get the mean of all labels.  Each row
    is scored by itself, so repeated rows and null ids come back as they are;
    other columns are ignored, and no rows give no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(space)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[at:at + BLOCK] for at in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([np.zeros(0), *(sent.value.score(np.stack([term_counts(t) for t in b])) for b in blocks)]))

    return docs.select("doc_id", score("text").alias("score"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by the labelled ones outside the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scores = quality_scores_frame(docs, train_quality(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
