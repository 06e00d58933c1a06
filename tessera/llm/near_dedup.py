"""Near duplicates by MinHash with tensored banding, verified on full shingle sets.

A table key joins a short hash from one collection with one from a second, so
8 + 8 short hashes of 2 minima each make 64 tables: 32 minima do the work of
256.  Pairs with similarity 0.8 share no table in fewer than one case in 1700,
pairs with 0.9 in fewer than one in 200,000.

Within a table, all are compared with one member first, and then with those
that did not join the table's largest component, a few at a time, until no two
are left that are neither compared nor connected.  So no link between groups
is lost, and no group is expanded into all of its pairs.

Two members of a table are compared only if their parity sketches allow it:
every shingle flips one bit of a set's sketch, so two sets differ in at least
as many shingles as their sketches do in bits.

Texts with a long passage in common may fill a table without being similar.
Such a table is split by rare shingles: two sets that overlap enough share one
of their rarest, however the rest is ordered, so only texts with a rare shingle
in common are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .common import one_row_per_id
from .words import mix, shingle_hashes, word_hashes

#: Short hashes in each of the two collections, and minima in a short hash.
HALVES, MINIMA = 8, 2
#: Tables with more members to compare with all others are split by rare shingles.
CROWDED = 16
#: Members of a table that are compared with all others in one round, at most; the first rounds take fewer.
AT_A_TIME = 1024
#: Shingles are counted by this many bits of their hashes; the counts (4 MB) are sent to all executors.
COUNT_BITS = 20
#: 64-bit words in a parity sketch.
SKETCH = 16
_FACTORS = mix(np.arange(1, 2 * HALVES * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z in lower case."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower()), size))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * ``SKETCH`` hash values, a bit that tells whether an odd number of shingles have it."""
    odd = np.bincount((mix(shingles) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at:at + 4096] * _FACTORS[:, None]).min(axis=1))
    return least


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """The size of each document's shingle set, 128 bits naming the set, its short hashes, and its parity sketch."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                found = shingle_set(text, size)
                halves = mix(_minima(found).reshape(-1, MINIMA)).sum(axis=1, dtype=np.uint64) if len(found) else found
                named = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).astype(np.int64)
                out.append((doc_id, len(found), named[0], named[1], halves.astype(np.int64), parity_sketch(found)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_a", "set_b", "halves", "sketch"])

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, halves array<bigint>, sketch array<bigint>")


def _possible(a: DataFrame, b: DataFrame, percent: int) -> DataFrame:
    """(a, b, of_a, of_b): members of ``a`` and ``b`` in one table whose sets could overlap enough, and the components they are of."""
    apart = " + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH))
    smaller_first = "(a.first or a.n > b.n) and (b.first or b.n > a.n)"
    near_sizes = f"least(a.n, b.n) * 100 >= greatest(a.n, b.n) * {percent}"
    near_sketches = f"({apart}) * {100 + percent} <= (a.n + b.n) * {100 - percent}"
    met = a.alias("a").join(b.alias("b"), F.expr(f"a.key = b.key and a.component <> b.component and {smaller_first} and {near_sizes} and {near_sketches}"))
    ends = [F.struct(f"{x}.doc_id", f"{x}.component") for x in "ab"]
    return met.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).distinct().select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.component").alias("of_a"), F.col("y.component").alias("of_b"))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): the components of the ``pairs`` whose full shingle sets overlap by ``percent`` of their union or more."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, of_a = None, None
        for rows in batches:
            keep = []
            for a, text_a, text_b in zip(rows["a"], rows["text_a"], rows["text_b"]):
                if a != last:
                    last, of_a = a, shingle_set(text_a, size)
                of_b = shingle_set(text_b, size)
                both = len(np.intersect1d(of_a, of_b, assume_unique=True))
                keep.append(100 * both >= percent * (len(of_a) + len(of_b) - both))
            yield rows.loc[keep, ["of_a", "of_b"]].drop_duplicates().set_axis(["a", "b"], axis=1)

    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").mapInPandas(verify, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), for every node with a link.

    Alternates two steps that hang each node's neighbours under its smallest
    one, until every node hangs under one that hangs under none; every round
    is written.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        near = edges.union(edges.select("b", "a"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
                            .where("a <> b").distinct(), "stars")
        hangs = edges.select(F.col("a").alias("node"), F.lit(1).alias("times")).union(edges.select("b", F.lit(1)).distinct())
        if hangs.groupBy("node").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many of the texts' shingles have each value of the first ``COUNT_BITS`` bits; 1 also stands for none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for b in batches:
            for text in b["text"]:
                np.add.at(total, (shingle_set(text, size) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places, "n": total[places]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"places": [b["place"].to_numpy("<u4").tobytes()], "counts": [b["n"].clip(upper=2**32 - 1).to_numpy("<u4").tobytes()]})

    found = texts.select("text").mapInPandas(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).where("n > 1")
    counts = np.ones(1 << COUNT_BITS, dtype=np.uint32)
    # a million counts come as bytes, as one object for each would fill the memory of the session's process
    for places, n in found.mapInPandas(pack, "places binary, counts binary").collect():
        counts[np.frombuffer(places, "<u4")] = np.frombuffer(n, "<u4")
    return counts


def _rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, doc_id, n, first, sketch): the rarest shingles of each text, so many that sets overlapping by ``percent`` share one.

    Sets of a and b shingles, a <= b, that overlap by the share p of their union
    have p * b and 2 * p / (1 + p) * a shingles in common at least.  So in an
    order that holds for all texts, one that they share is among the first
    a - 2 * p / (1 + p) * a + 1 of the smaller set, for which ``first`` is true,
    and among the first b - p * b + 1 of the larger one; ``n`` is the set's size.
    """
    sent = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, size))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                found = shingle_set(text, size)
                n = len(found)
                times = sent.value[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                order = np.lexsort((found, times))[:n - -(-percent * n // 100) + 1]
                first = np.arange(len(order)) <= n - -(-2 * percent * n // (100 + percent))
                shared = times[order] > 1
                sketch = parity_sketch(found)
                rows += [(k, doc_id, n, f, sketch) for k, f in zip(found[order[shared]].astype(np.int64), first[shared])]
            yield pd.DataFrame(rows, columns=["key", "doc_id", "n", "first", "sketch"])

    return texts.select("doc_id", "text").mapInPandas(rarest, "key bigint, doc_id bigint, n bigint, first boolean, sketch array<bigint>")


def _open_tables(members: DataFrame, known: DataFrame) -> DataFrame:
    """``members`` of tables with pairs left to compare, with their components, and ``side`` and ``size``.

    Such a pair has a member outside the table's largest component, and one that
    is ``first``.  ``side`` is true for the smaller of these two groups, and
    ``size`` is how many it has.
    """
    held = members.join(known, members["doc_id"] == known["node"], "left").select(*members.columns, F.coalesce("component", "doc_id").alias("component"))
    counts = held.groupBy("key", "component").agg(F.count("*").alias("n_all"), F.count_if("first").alias("n_first"))
    parts = counts.groupBy("key").agg(F.max_by("component", F.struct("n_all", "component")).alias("main"),
                                      (F.sum("n_all") - F.max("n_all")).alias("outside"), F.sum("n_first").alias("firsts"))
    side = F.when(F.col("firsts") < F.col("outside"), F.col("first")).otherwise(F.col("component") != F.col("main"))
    return materialize(held.join(parts.where("outside > 0 and firsts > 0"), "key").select(
        *members.columns, "component", side.alias("side"), F.least("outside", "firsts").alias("size")), "open-tables")


def _merged(known: DataFrame, links: DataFrame) -> DataFrame:
    """``known`` (node, component) after joining the components that ``links`` (a, b) connect."""
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("least"))
    nodes = known.union(joined.select("component", "component")).distinct()
    return materialize(nodes.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component")), "components")


def _components(keys: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of the documents linked with others that share a table of ``keys`` (key, doc_id) with them."""
    heads = keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")).where("head < tail").drop("tail")
    members = materialize(keys.join(heads, "key").join(sketches, "doc_id").select(
        "key", "doc_id", "n", F.lit(True).alias("first"), "sketch", F.col("doc_id").alias("component"), (F.col("doc_id") == F.col("head")).alias("leads")), "tables")
    texts = materialize(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")
    pairs = _possible(members.where("leads"), members.where("not leads"), percent)
    members = members.where("not leads").drop("component", "leads")
    known, turn = None, 0
    while True:
        links = materialize(_similar(pairs, texts, size, percent), "links")
        known = connected_components(links) if known is None else _merged(known, links)
        held = _open_tables(members, known)
        full = held.where(F.col("size") > CROWDED)
        if not turn and not full.isEmpty():
            rare = _rare_shingles(texts.join(full.select("doc_id").distinct(), "doc_id", "left_semi"), size, percent)
            held = _open_tables(held.where(F.col("size") <= CROWDED).select(*members.columns).union(rare), known)
        if held.isEmpty():
            return known
        # one side of a table takes turns in being compared with all others: few at first, which connect most of a large group
        turn += 1
        at_a_time = min(AT_A_TIME, CROWDED ** turn)
        draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        held = held.withColumn("leads", F.col("side") & (draw * F.col("size") < at_a_time))
        pairs = _possible(held.where("leads"), held, percent)
        members = held.where((F.col("size") > at_a_time) & ~F.col("leads")).select(*members.columns)


def near_duplicates_frame(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its shingle count, its group's smallest doc_id, and whether it is that one.

    Documents are linked if their sets of word shingles overlap by
    ``percent`` of the union.  A text with fewer words is one shingle; a null
    text or one without words has none and is linked with nothing.  Rows
    without a doc_id are left out; rows sharing one are one document (its
    greatest text).  No rows give no rows, and other columns are ignored.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    signed = materialize(signatures(docs, shingle_words), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    # equal sets are one class, which its smallest doc_id stands for
    classes = materialize(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("halves").alias("halves"),
                                                                          F.first("sketch").alias("sketch")), "classes")
    a = F.transform(F.slice("halves", 1, HALVES), lambda x, i: F.xxhash64(i, x))
    b = F.transform(F.slice("halves", HALVES + 1, HALVES), lambda x, i: F.xxhash64(i, x))
    keys = (classes.select("first", F.explode(a).alias("a"), b.alias("b")).select("first", "a", F.explode("b").alias("b"))
            .select(F.xxhash64("a", "b").alias("key"), F.col("first").alias("doc_id")))
    sketches = classes.select(F.col("first").alias("doc_id"), F.col("n_shingles").alias("n"), "sketch")
    groups = _components(keys, sketches, docs, shingle_words, percent)
    named = classes.join(groups, classes["first"] == groups["node"], "left").select(*same, F.coalesce("component", "first").alias("component"))
    out = signed.select("doc_id", *same).join(named, same, "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal documents by their four-word shingles."""
    return near_duplicates_frame(read_table(spark, sf_dir, "documents"), shingle_words=4)
