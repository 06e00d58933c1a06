"""Exact copies, near copies, shared lines and shared passages against plain versions."""

import os
import tracemalloc
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from corpora import frame, odd_texts, rows_by_id, sha, words
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, line_dedup, near_dedup, substring_dedup


def sql_rows(sql, docs=None, folder=None):
    con = duckdb.connect()
    if docs is None:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    else:
        con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
        con.executemany("INSERT INTO documents VALUES (?, ?)", [(r.doc_id, r.text) for r in docs.collect()])
    return sorted(con.execute(sql).fetchall())


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_components(texts, size, percent=80):
    """doc_id -> (set size, smallest connected doc_id), comparing all pairs."""
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def plain_passages(texts, window=20):
    """doc_id -> (words, removed, digest of what stays), looking up every window."""
    seen, out = set(), {}
    for i, t in enumerate(texts):
        w = words(t)
        gone = set()
        for s in range(len(w) - window + 1):
            run = tuple(w[s:s + window])
            if run in seen:
                gone.update(range(s, s + window))
            seen.add(run)
        out[i] = (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("how", [{}, {"block_chars": 16}, {"block_chars": 16, "hash_bits": 3}], ids=["plain", "short-blocks", "clashing-hashes"])
def test_exact_duplicates(spark, how):
    docs = frame(spark, odd_texts())
    got = exact_dedup.exact_duplicates_frame(docs, **how).collect()
    assert sorted(map(tuple, got)) == sql_rows(exact_dedup.EXACT_DUPLICATES_SQL, docs)


def test_shared_lines(spark, monkeypatch):
    docs = frame(spark, odd_texts())
    want = sql_rows(line_dedup.SHARED_LINES_SQL, docs)
    assert sum(r[2] for r in want) > 5

    def got():
        out = line_dedup.shared_lines_frame(docs)
        return sorted((r.doc_id, r.n_lines, r.n_dropped, sha(r.kept_text)) for r in out.collect())

    assert got() == want
    monkeypatch.setattr(line_dedup, "LEAST_HOT", 2)
    assert got() == want


def test_shared_lines_in_a_document_of_many_lines(spark):
    common = "this line is in three documents"
    long = "\n".join(common if i in (3, 700, 9_999) else f"line {i}" for i in range(10_000))
    got = rows_by_id(line_dedup.shared_lines_frame(frame(spark, [long, common, common])), "n_lines", "n_dropped", "kept_text")
    assert got[0] == (10_000, 3, "\n".join(x for x in long.split("\n") if x != common))
    assert got[1] == (1, 1, "") and got[2] == (1, 0, common)


@pytest.mark.parametrize("query,sql", [(exact_dedup.exact_duplicates, exact_dedup.EXACT_DUPLICATES_SQL),
                                       (line_dedup.shared_lines, line_dedup.SHARED_LINES_SQL)], ids=["copies", "lines"])
def test_tables_match_sql(spark, small, query, sql):
    assert sorted(map(tuple, query(spark, small).collect())) == sql_rows(sql, folder=small)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(spark, size):
    texts = odd_texts()
    got = rows_by_id(near_dedup.near_duplicates_frame(frame(spark, texts), shingle_words=size), "n_shingles", "component_id", "kept")
    want = plain_components(texts, size)
    assert got == {i: (n, c, c == i) for i, (n, c) in want.items()}


@pytest.mark.parametrize("crowded", [2, 1000])
def test_large_tables_lose_no_link(spark, monkeypatch, crowded):
    """Groups that share many minima but hang together only through some members."""
    monkeypatch.setattr(near_dedup, "AT_A_TIME", 2)
    monkeypatch.setattr(near_dedup, "CROWDED", crowded)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(16):
        w = list(base)
        for j in range(i % 8):
            w[(17 * j + 5 * (i // 8)) % 120] = f"v{i}x{j}"
        texts.append(" ".join(w))
    got = rows_by_id(near_dedup.near_duplicates_frame(frame(spark, texts)), "component_id")
    assert {i: c for i, (c,) in got.items()} == {i: c for i, (_, c) in plain_components(texts, 5).items()}


def test_rare_shingles_meet_in_all_similar_pairs(spark):
    """Texts of different lengths around one passage: similar ones share a shingle that is ``first`` in the smaller."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join([passage] + [f"q{i // 4}x{j}" for j in range(i)]) for i in range(40)]
    held = defaultdict(dict)
    for r in near_dedup._rare_shingles(frame(spark, texts), 4, 80).collect():
        held[r.doc_id][r.key] = r["first"]
    sets = [set(near_dedup.shingle_set(t, 4).tolist()) for t in texts]
    pairs = [(i, j) for j in range(40) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert len(pairs) > 40
    assert all(any(held[i][k] for k in held[i].keys() & held[j].keys()) for i, j in pairs)


def test_texts_that_differ_too_much_are_not_compared(spark, monkeypatch):
    """Texts with two thirds in common share tables; their sketches tell that they are not similar."""
    compared, similar = [], near_dedup._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_similar", counted)
    common = " ".join(f"p{i}" for i in range(1000))
    texts = [f"{common} " + " ".join(f"q{i}x{j}" for j in range(500)) for i in range(30)]
    got = rows_by_id(near_dedup.near_duplicates_frame(frame(spark, texts + [texts[7] + " more"])), "component_id")
    assert got == {i: (min(i, 7) if i == 30 else i,) for i in range(31)}
    assert 1 <= sum(compared) <= 3


def test_shingle_counts_take_little_memory(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit(300_000)), lambda x: F.concat(F.lit("w"), x.cast("string")))
    texts = spark.range(2).select(F.concat_ws(" ", words).alias("text"))
    found = near_dedup.shingle_set(texts.first().text, 4) >> np.uint64(64 - near_dedup.COUNT_BITS)
    want = np.maximum(1, 2 * np.bincount(found.astype(np.int64), minlength=1 << near_dedup.COUNT_BITS))
    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    tracemalloc.start()
    try:
        got = near_dedup._shingle_counts(texts, 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    assert peak < 20e6
    assert (got == want).all()


def test_near_duplicates_of_table(spark, small):
    rows = sorted(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    assert [r.doc_id for r in rows] == list(range(len(rows)))
    got = rows_by_id(near_dedup.near_duplicates(spark, small), "n_shingles", "component_id")
    want = indexed_components([r.text for r in rows], 4)
    assert got == want


def indexed_components(texts, size):
    """As plain_components, comparing only documents that share a shingle."""
    sets, holders = [], defaultdict(list)
    for i, t in enumerate(texts):
        w = words(lower(t))
        sets.append({tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set())
        for x in sets[-1]:
            holders[x].append(i)
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        shared = defaultdict(int)
        for x in a:
            for j in holders[x]:
                if j < i:
                    shared[j] += 1
        for j, both in shared.items():
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 60)]
    got = near_dedup.connected_components(spark.createDataFrame(chain + star + [(3, 3), (1, 2), (2, 1)], "a bigint, b bigint"))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {1: 1, 2: 1}
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


@pytest.mark.parametrize("window", [20, 7])
def test_repeated_passages(spark, window):
    texts = odd_texts()
    got = {r.doc_id: (r.n_words, r.n_removed, sha(r.kept_text))
           for r in substring_dedup.repeated_passages_frame(frame(spark, texts), window).collect()}
    assert got == plain_passages(texts, window)


def test_repeated_passages_of_table(spark, small):
    rows = sorted(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    got = rows_by_id(substring_dedup.repeated_passages_removed(spark, small), "n_words", "n_removed", "kept_sha256")
    assert got == plain_passages([r.text for r in rows])


JOBS = {
    "exact": exact_dedup.exact_duplicates_frame, "lines": line_dedup.shared_lines_frame,
    "near": near_dedup.near_duplicates_frame, "passages": substring_dedup.repeated_passages_frame,
}


@pytest.mark.parametrize("job", JOBS)
def test_missing_and_shared_ids(spark, job):
    """Rows without an id are left out, and rows that share one are one document."""
    docs = frame(spark, ["b b b", "a a a", "c c c"])
    double = docs.union(docs).union(frame(spark, ["a"], first=1)).union(docs.selectExpr("cast(null as bigint) doc_id", *docs.columns[1:]))
    assert sorted(map(str, JOBS[job](double).collect())) == sorted(map(str, JOBS[job](docs).collect()))
    assert JOBS[job](docs.limit(0)).count() == 0


def test_parity_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(4)
    for size, changed in ((5, 3), (200, 20), (3_000, 900)):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)])
        bits = [np.unpackbits(near_dedup.parity_sketch(s).view(np.uint8)) for s in (a, b)]
        assert 0 < (bits[0] != bits[1]).sum() <= 2 * changed


def test_compared_pairs_grow_with_the_group_and_not_with_its_square(spark, monkeypatch):
    rng, compared = np.random.default_rng(8), []
    base, possible = [f"w{i}" for i in range(200)], near_dedup._possible

    def counted(pairs, *rest):
        compared[-1] += pairs.count()
        return possible(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_possible", counted)
    for n in (300, 1_500):
        texts = []
        for _ in range(n):
            words = list(base)
            for i in rng.integers(0, 200, rng.integers(0, 13)):
                words[i] = f"x{rng.integers(1 << 40)}"
            texts.append(" ".join(words))
        compared.append(0)
        near_dedup.near_duplicates_frame(frame(spark, texts)).count()
    assert compared[1] / 1_500 <= 1.5 * compared[0] / 300, compared
