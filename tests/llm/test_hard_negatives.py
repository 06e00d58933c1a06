"""Hard negatives against a comparison of all rows.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, label int, vector array<bigint>"


def plain_version(rows, every, positives=5, negatives=3):
    """(anchor, positive, rank, negative, scores) from all inner products; rows are (id, label, vector)."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows], dtype=np.int64)
    out = set()
    for anchor in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        near = [i for i in order if labels[i] == labels[anchor] and i != anchor][:positives]
        for p in near:
            s = scores[p]
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * s <= 100 * scores[i] <= 95 * s][:negatives]
            out |= {(ids[anchor], ids[p], rank, ids[i], s, scores[i]) for rank, i in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("width,slab_rows", [(6, 300), (2, 4096), (1, 100)])
def test_matches_plain_version(spark, width, slab_rows):
    rng = np.random.default_rng(width)
    rows = [(int(i), int(rng.integers(0, 4)), [int(x) for x in rng.integers(-20, 21, width)]) for i in rng.permutation(1500)]
    common = [int(x) for x in rng.integers(1, 9, width)]
    rows = [(i, label, common if i % 3 == 0 else v) for i, label, v in rows]  # a third of all rows are one vector
    got = hn.hard_negatives_frame(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, slab_rows=slab_rows).collect()
    want = plain_version(rows, 50)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_table(spark, small):
    e = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding, dtype=float)).astype(int)) for r in e]
    got = hn.hard_negatives(spark, small).collect()
    want = plain_version(rows, 50)
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_odd_rows(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [3, 4]), (2, 1, [3]), (3, 2, [2, 4]), (3, 2, [1, 1]), (4, 2, None), (5, None, [3, 4]), (None, 2, [3, 4]), (6, 2, [])]
    got = hn.hard_negatives_frame(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert {tuple(r) for r in got} == {(0, 1, 1, 3, 25, 22)}
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives_frame(none, F.lit(True)).count() == 0


def test_missing_components_take_no_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(50, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [0.9, 0.9]), (3, 2, [nan, 0.9]), (4, 2, [0.9, inf]), (5, 2, [None, 0.9]), (6, 2, None), (8, None, [0.9, 0.9])]
    spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = hn.hard_negatives(spark, str(tmp_path)).collect()
    assert [(r.positive_id, r.negative_id, r.negative_score) for r in got] == [(1, 2, 230 * 512)]
