"""Mixing sources to target weights, by exact subset sums over document lengths.

Documents are counted by source and exact length.  Each source's budget is
met by an even share of every length, and what is left by a bounded-knapsack
search over the uses still allowed.
The search says how many documents of each length to take; a seeded hash of
the doc_id says which.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .common import one_row_per_id, rank_within

#: Words of a budget that are left to the knapsack search; larger rests are first reduced by the longest documents.
SEARCH_WORDS = 1 << 16


def source_targets(sizes: Sequence[float], weights: Sequence[float], max_times: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``max_times`` its size; the excess is shared again."""
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        share = rest / sum(weights[i] for i in free)
        full = [i for i in free if share * weights[i] > max_times * sizes[i]]
        for i in full or free:
            targets[i] = float(max_times * sizes[i]) if full else share * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= set(full)
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as can be, from below."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths)
    for i in order:
        if rest > SEARCH_WORDS and 0 < lengths[i] <= rest:
            n = min(int(counts[i] - taken[i]), int((rest - SEARCH_WORDS) // lengths[i]) + 1, int(rest // lengths[i]))
            taken[i] += n
            rest -= n * int(lengths[i])
    sums, steps = 1, []
    for i in order:
        left, lot = min(int(counts[i] - taken[i]), rest // max(1, int(lengths[i]))), 1
        while lengths[i] and left > 0 and not sums >> rest:
            lot = min(lot, left)
            steps.append((i, lot, sums))
            sums |= (sums << lot * int(lengths[i])) & ((1 << rest + 1) - 1)
            left, lot = left - lot, lot * 2
    reached = sums.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> reached & 1:
            taken[i] += lot
            reached -= lot * int(lengths[i])
    return taken


def _plan(lengths: pd.DataFrame, max_times: int) -> pd.DataFrame:
    """Uses of every document, and documents used once more, for each length of one source."""
    size, n = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
    uses = fit_budget(size, n * max_times, round(float(lengths["target"].iloc[0]))) if size.any() else n * 0
    return lengths[["origin", "size"]].assign(copies=uses // n, extra=uses % n)


def mix_sources_frame(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_times: int = 3, seed: int = 0) -> DataFrame:
    """How often each document is used so that sources reach their target shares.

    A document's size is its number of words; null and empty texts have none
    and are never taken.  Sources are ordered by code point, the null source
    last, and take ``weights`` in turn.  Equal ``seed`` and rows give equal
    choices.  Rows without a doc_id are left out; rows sharing one are one
    document (the greatest row).  No rows give no rows, and other columns are
    ignored.  One row per source passes through the driver.
    """
    spark = docs.sparkSession
    docs = one_row_per_id(docs, "doc_id", "text", "source")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sized = materialize(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"), words.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "sized")
    lengths = sized.groupBy("origin", "size").agg(F.count("*").alias("n"))
    sources = sorted(lengths.groupBy("origin").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect(),
                     key=lambda r: (not r.origin, r.origin))
    targets = source_targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], max_times)
    goal = spark.createDataFrame([(r.origin, r["size"], t) for r, t in zip(sources, targets)],
                                 "origin string, source_size bigint, target double")
    plan = materialize(lengths.join(goal, "origin").groupBy("origin").applyInPandas(
        lambda rows: _plan(rows, max_times), "origin string, size bigint, copies bigint, extra bigint"), "mix-plan")
    # the first `extra` documents by draw get one copy more
    chosen = rank_within(sized, ["origin", "size"], "draw", "doc_id").join(plan, ["origin", "size"]).join(goal, "origin")
    times = F.col("copies") + (F.col("nth") <= F.col("extra")).cast("bigint")
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("times"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document for a mixture with source weights 5, 2, 1 and at most three uses."""
    return mix_sources_frame(read_table(spark, sf_dir, "documents")).drop("times")
