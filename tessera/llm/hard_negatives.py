"""Hard negatives by best-first search in packed R-trees.

Sort-tile-recursive packing starts in Spark: a range partition on the first
coordinate gives slabs of equal size.  Each slab is small enough for one task,
which sorts it into tiles on the next coordinates and into leaves with minimum
bounding boxes.  The corners of a box bound every coordinate's part of an
inner product, so a search opens the most promising box first, leaves out those
whose scores lie outside its window, and ends at the first one that cannot
reach the scores found.

An anchor searches its own slab first.  What it finds there raises the lower
end of its window before it is sent to the other slabs, which then return
little.  All scores are exact, so the results are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .common import one_row_per_id

#: Rows in a slab, about, and in a leaf of its tree; boxes under one inner box.
SLAB_ROWS, LEAF_ROWS, FANOUT = 4096, 128, 8
_LEAST, _MOST = -(1 << 62), 1 << 62


class PackedTree:
    """An R-tree over one slab's rows: leaves of equal size and one level of boxes above them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, vectors[:, min(1, vectors.shape[1] - 1)]))
        tile = LEAF_ROWS * FANOUT
        # within each run on the second coordinate, rows are ordered by the third
        order = np.concatenate([t[np.lexsort((ids[t], vectors[t, min(2, vectors.shape[1] - 1)]))]
                                for t in np.split(order, range(tile, len(order), tile))])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        at = np.arange(0, len(order), LEAF_ROWS)
        leaves = [np.minimum.reduceat(self.vectors, at), np.maximum.reduceat(self.vectors, at), np.minimum.reduceat(self.ids, at)]
        up = np.arange(0, len(at), FANOUT)
        self.levels = [leaves, [f.reduceat(x, up) for f, x in zip((np.minimum, np.maximum, np.minimum), leaves)]]

    def _boxes(self, level: int, first: int, last: int, toward: np.ndarray, away: np.ndarray, low: int, high: int) -> list[tuple[int, int, int, int]]:
        """(−greatest score, smallest id, level, place) of the boxes whose scores may lie between ``low`` and ``high``."""
        floor, ceiling, ids = (x[first:last] for x in self.levels[level])
        most, least = ceiling @ toward + floor @ away, floor @ toward + ceiling @ away
        return [(-int(most[i]), int(ids[i]), level, first + int(i)) for i in np.flatnonzero((most >= low) & (least <= high))]

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, its first ``k`` rows as (score, id): highest scores first, ties by smaller id.

        Only rows of the anchor's label count if ``same``, only others otherwise; the anchor itself never does.
        """
        toward, away = np.maximum(vector, 0), np.minimum(vector, 0)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        low, high = min(w[0] for w in windows), max(w[1] for w in windows)
        queue = self._boxes(1, 0, len(self.levels[1][2]), toward, away, low, high)
        heapify(queue)
        while queue:
            most, least_id, level, place = heappop(queue)
            # rows of this box and of all later ones come after those already found
            open_windows = [i for i, (a, _) in enumerate(windows) if -most >= a and (len(found[i]) < k or (-most, -least_id) > found[i][0])]
            if not open_windows:
                break
            if level:
                for box in self._boxes(0, place * FANOUT, (place + 1) * FANOUT, toward, away, low, high):
                    heappush(queue, box)
                continue
            rows = slice(place * LEAF_ROWS, (place + 1) * LEAF_ROWS)
            scores, ids = (self.vectors[rows] @ vector).astype(np.int64), self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != anchor)
            for i in open_windows:
                floor = max(windows[i][0], found[i][0][0]) if len(found[i]) == k else windows[i][0]
                near = np.flatnonzero(fits & (scores >= floor) & (scores <= windows[i][1]))
                if len(near) > k:
                    near = near[np.lexsort((ids[near], -scores[near]))[:k]]
                for j in near:
                    one = (int(scores[j]), -int(ids[j]))
                    if len(found[i]) < k:
                        heappush(found[i], one)
                    else:
                        heappushpop(found[i], one)
        return [[(s, -i) for s, i in sorted(one, reverse=True)] for one in found]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def build_index(rows: DataFrame, slab_rows: int) -> DataFrame:
    """``rows`` (vec_id, label, vector) with their slab: equal ranges of the first coordinate, ties by vec_id."""
    slabs = max(1, -(-rows.count() // slab_rows))
    dealt = rows.repartitionByRange(slabs, F.get("vector", F.lit(0)), "vec_id")
    return materialize(dealt.withColumn("slab", F.spark_partition_id()), "slabs")


def search_slabs(index: DataFrame, queries: DataFrame, slabs: int, width: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): up to ``k`` rows of each query's slab for each of its windows.

    ``queries`` has vec_id, label, vector, slab and windows, an array of the
    least and greatest score.  Slabs and queries are dealt out together, and a
    task holds one slab at a time while its queries pass by.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slab, held, tree = None, [], None
        for batch in batches:
            for (at, asks), part in batch.groupby(["slab", batch["windows"].notna()], sort=True):
                if at != slab:
                    slab, held, tree = at, [], None
                if not asks:
                    held.append(part)
                    continue
                if held:
                    rows, held = pd.concat(held), []
                    tree = PackedTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width))
                if tree is None:
                    continue
                out = []
                for anchor, label, vector, windows in zip(part["vec_id"], part["label"], _matrix(part["vector"], width), part["windows"]):
                    found = tree.search(anchor, label, vector, same, [(w["low"], w["high"]) for w in windows], k)
                    out += [(anchor, i, vec_id, score) for i, one in enumerate(found) for score, vec_id in one]
                yield pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])

    columns = ["slab", "vec_id", "label", "vector", "windows"]
    rows = index.withColumn("windows", F.lit(None).cast("array<struct<low: bigint, high: bigint>>")).select(*columns)
    together = rows.unionByName(queries.select(*columns)).repartition(2 * slabs, "slab").sortWithinPartitions("slab", F.col("windows").isNotNull())
    return together.mapInPandas(run, "anchor_id bigint, window int, vec_id bigint, score bigint")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows for each anchor and window, with their ``place``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def nearest_in_windows(index: DataFrame, queries: DataFrame, slabs: int, width: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, place): the first ``k`` rows of the whole index for each window of each query."""
    own = materialize(search_slabs(index, queries, slabs, width, same, k), "own-slab")
    # rows that come after k others already found need not be looked for
    floors = own.groupBy("anchor_id", "window").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    floors = floors.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "floor"))).alias("floors"))
    raised = F.transform("windows", lambda w, i: F.struct(F.greatest(w["low"], F.try_element_at("floors", i)).alias("low"), w["high"].alias("high")))
    elsewhere = queries.join(floors, queries["vec_id"] == floors["anchor_id"], "left").withColumn("windows", raised).withColumnRenamed("slab", "own")
    elsewhere = elsewhere.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1)))).where("slab <> own")
    return _first(own.unionByName(search_slabs(index, elsewhere, slabs, width, same, k)), k)


def hard_negatives_frame(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                         slab_rows: int = SLAB_ROWS) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a score window.

    ``rows`` has vec_id, label and vector, an array of whole numbers below
    2**20 in size; a score is an inner product.  A negative's score lies
    between ``low`` and ``high`` percent of the positive's.  Rows with a null
    id, label or vector take no part, and rows sharing an id are one, the
    greatest.  A vector shorter than others ends in zeros.  Anchors without a
    positive or a negative return nothing, and no rows give no rows.
    """
    rows = one_row_per_id(rows.where("label is not null and vector is not null"), "vec_id", "label", "vector")
    index = build_index(rows, slab_rows)
    last, longest = index.agg(F.max("slab"), F.max(F.size("vector"))).first()
    slabs, width = (last or 0) + 1, max(1, longest or 0)
    asked = index.where(anchors)
    window = lambda a, b: F.struct(F.lit(a).cast("bigint").alias("low"), F.lit(b).cast("bigint").alias("high"))
    near = materialize(nearest_in_windows(index, asked.withColumn("windows", F.array(window(_LEAST, _MOST))), slabs, width, True, positives), "positives")
    lists = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("found"))
    score = lambda p: p["positive_score"]
    # scores are whole numbers, so the bounds are rounded inwards
    bounds = F.transform("found", lambda p: F.struct(F.ceil(score(p) * low / 100).alias("low"), F.floor(score(p) * high / 100).alias("high")))
    queries = asked.join(lists, asked["vec_id"] == lists["anchor_id"]).withColumn("windows", bounds)
    hard = nearest_in_windows(index, queries, slabs, width, False, negatives)
    return hard.join(lists, "anchor_id").withColumn("positive", F.get("found", F.col("window"))).select(
        "anchor_id", "positive.positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive.positive_score", F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with components in 1/256 and a seventh of the labels shifted by one."""
    rows = read_table(spark, sf_dir, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives_frame(rows.where(usable).select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 50 == 0)
