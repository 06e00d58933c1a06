"""Votes of similar labelled texts.  All texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from corpora import frame, odd_texts

from tessera.llm import quality


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("score", "predicted", "quality").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    found = Counter((r.quality, r.predicted) for r in rows)
    assert found[0, 0] >= 0.9 * (found[0, 0] + found[0, 1]) and found[1, 0] <= 0.005 * (found[1, 0] + found[1, 1]), found


def test_votes_equal_a_plain_version():
    rng = np.random.default_rng(5)
    counts, labels = rng.random((80, 1 << quality.TERM_BITS), dtype=np.float32) ** 9, rng.integers(0, 2, 80)
    space = quality.fit_space(counts[:60], labels[:60], latent=16)
    got = space.score(counts[60:], neighbours=7)
    for row, score in zip(counts[60:], got):
        v = row @ space.projection
        near = sorted(((float(v @ w / np.linalg.norm(v)), int(y)) for w, y in zip(space.vectors, space.labels)), reverse=True)[:7]
        assert score == pytest.approx(sum(c * y for c, y in near if c > 0) / sum(c for c, _ in near if c > 0), abs=1e-4)


def test_latent_vectors_are_the_leading_singular_ones():
    counts = np.stack([quality.term_counts(t) for t in odd_texts()[:30]])
    space = quality.fit_space(counts, np.zeros(30), latent=5)
    rarity = np.log(31 / (1 + (counts > 0).sum(axis=0))) + 1
    u, s, _ = np.linalg.svd(counts * rarity, full_matrices=False)
    want = u[:, :5] * s[:5]
    assert np.abs(space.vectors @ space.vectors.T - (lambda w: w @ w.T)(want / np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-9))).max() < 1e-2


def test_odd_texts_and_missing_labels(spark):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(3, 1), (None, 1), (4, None)], "doc_id bigint, quality int")
    space = quality.train_quality(docs, labels)
    assert len(space.labels) == 20
    scored = quality.quality_scores_frame(docs, space).join(docs, "doc_id").collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert {round(r.score, 6) for r in scored if not (r.text or "").strip(" \n\t")} == {round(float(space.labels.mean()), 6)}
    none = quality.train_quality(docs, labels.where("quality is null"))
    assert {r.score for r in quality.quality_scores_frame(docs, none).collect()} == {0.5}
    assert quality.quality_scores_frame(docs.limit(0), space).count() == 0
