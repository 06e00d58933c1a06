"""The stages from raw documents to packed sequences.  All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline
from corpora import frame, odd_texts


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(60)]
    toxic = [t + " vile scum" for t in prose[:20]]
    clean, near = prose[20:], prose[20] + " more"
    texts = toxic + clean + [near, clean[1], None, ""]
    docs = frame(spark, texts, ["a" if i % 2 else "b" for i in range(len(texts))])
    labels = spark.createDataFrame([(i, 1, int(i < 20)) for i in range(60)], "doc_id bigint, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)
    kept = lambda df: sorted(r.doc_id for r in df.collect())

    mild = stage["remove_toxic"](spark, docs, str(tmp_path))
    assert mild.columns == docs.columns and kept(mild) == list(range(20, 64))
    single = stage["remove_copies"](spark, mild, str(tmp_path))
    assert single.columns == docs.columns and kept(single) == [20, *range(22, 62), 63]
    apart = stage["remove_near_copies"](spark, single, str(tmp_path))
    assert apart.columns == docs.columns and kept(apart) == [20, *range(22, 60), 61, 63]
    mixed = stage["mix_sources"](spark, apart, str(tmp_path))
    assert mixed.columns == docs.columns and set(kept(mixed)) <= set(kept(apart))
    packed = stage["pack_sequences"](spark, mixed, str(tmp_path))
    assert packed.count() == mixed.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == packed.count()


def test_rows_without_an_id_or_with_a_shared_one_are_documents(spark, small):
    rng = random.Random(8)
    a, b, c, d, e, f = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6))
    near = a + " more"
    rows = [(None, a), (None, a), (None, b), (3, near), (5, c), (5, c), (5, d), (7, d), (8, e), (9, e), (None, e), (5, f), (None, None)]
    docs = spark.createDataFrame([(i, t, "web", n) for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, source string, count int")
    stage = dict(corpus_pipeline.STAGES)
    kept = lambda df: Counter((r.doc_id, r.text) for r in df.collect())

    single = stage["remove_copies"](spark, docs, small)
    assert single.columns == docs.columns
    assert kept(single) == Counter([(None, a), (None, b), (3, near), (5, c), (7, d), (9, e), (5, f), (None, None)])
    apart = stage["remove_near_copies"](spark, single, small)
    assert kept(apart) == Counter([(None, b), (3, near), (5, c), (7, d), (9, e), (5, f), (None, None)])
    assert kept(stage["remove_near_copies"](spark, docs, small)) == Counter([(None, b), (3, near), (5, c), (5, d), (8, e), (5, f), (None, None)])
    uses = Counter(r["count"] for r in stage["mix_sources"](spark, docs.where("text is not null"), small).collect())
    assert uses == Counter(range(len(rows) - 1))


def test_stages_take_odd_and_no_rows(spark, small):
    for docs in (frame(spark, odd_texts()), frame(spark, odd_texts()).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small)
            assert name == "pack_sequences" or out.columns == docs.columns
            out.count()
