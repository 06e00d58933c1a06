"""Removal of long passages that also stand earlier in the corpus.

Every run of 20 words is an edge of a de Bruijn graph.  Consecutive edges that
share their smallest inner run of 6 words form an unbranched path, which is
stored as one row: about one row for eight words.  Joins on these paths find
the document that holds each first; only where paths with the same inner run
differ are single edges compared.  The coordinates found are then applied to
the texts, where neighbouring edges merge into the passages to remove.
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
from .words import mix, span_hashes, word_hashes

#: Words of an edge and of the inner run that paths are gathered by.
WINDOW, INNER = 20, 6
_PLACE = np.uint64((1 << 24) - 1)


def _paths(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unbranched paths of a text: inner run, content, first window and number of windows of each."""
    n = len(words) - window + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.uint64)
        return none, none, none.astype(np.int64), none.astype(np.int64)
    inner = min(INNER, window)
    at = np.arange(len(words) - inner + 1)
    runs = span_hashes(words, at, at + inner)
    # ordered by hash, then by place, so that the smallest also says where it is
    least, reach, span = (mix(runs + np.uint64(1)) & ~_PLACE) | (at.astype(np.uint64) & _PLACE), 1, window - inner + 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    first = np.arange(n, dtype=np.uint64)
    smallest = (first + ((least - first) & _PLACE)).astype(np.int64)
    starts = np.flatnonzero(np.diff(smallest, prepend=-1))
    counts = np.diff(starts, append=n)
    return runs[smallest[starts]], span_hashes(words, starts, starts + counts + window - 1), starts, counts


def _first_owner(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.min("doc_id").alias("owner"), F.count("*").alias("holders"))


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, paths, windows): what to remove from each document that repeats another.

    ``paths`` are contents of paths that a smaller doc_id holds too, and
    ``windows`` the starts of single windows that do.  Repeats within a
    document are seen in its text and not listed.
    """
    def to_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 256):
                found = [_paths(word_hashes((t or "").encode()), window)[:2] for t in b["text"].iloc[at:at + 256]]
                firsts = [np.unique(content, return_index=True)[1] for _, content in found]
                yield pd.DataFrame({
                    "inner": np.concatenate([x[0][i] for x, i in zip(found, firsts)]).astype(np.int64),
                    "content": np.concatenate([x[1][i] for x, i in zip(found, firsts)]).astype(np.int64),
                    "doc_id": np.repeat(b["doc_id"].iloc[at:at + 256].to_numpy(), [len(i) for i in firsts])})

    paths = materialize(docs.mapInPandas(to_paths, "inner bigint, content bigint, doc_id bigint"), "paths")
    owners = materialize(_first_owner(paths, "inner", "content"), "path-owners")
    later = (paths.join(owners.where("holders > 1"), ["inner", "content"]).where("doc_id > owner")
             .groupBy("doc_id").agg(F.collect_list("content").alias("paths")))
    branching = owners.groupBy("inner").count().where("count > 1").select("inner")
    open_paths = owners.join(branching, "inner").groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list("content").alias("open"))

    def to_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc_id, text, contents in zip(b["doc_id"], b["text"], b["open"]):
                words = word_hashes((text or "").encode())
                inner, content, starts, counts = _paths(words, window)
                mine = np.isin(content, np.asarray(contents, dtype=np.int64).astype(np.uint64))
                starts, counts, inner = starts[mine], counts[mine], inner[mine]
                at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                edges, first = np.unique(span_hashes(words, at, at + window), return_index=True)
                yield pd.DataFrame({"inner": np.repeat(inner, counts)[first].astype(np.int64), "edge": edges.astype(np.int64),
                                    "doc_id": doc_id, "start": at[first]})

    edges = materialize(docs.join(open_paths, "doc_id").mapInPandas(
        to_windows, "inner bigint, edge bigint, doc_id bigint, start bigint"), "edges")
    single = (edges.join(_first_owner(edges, "inner", "edge").where("holders > 1"), ["inner", "edge"]).where("doc_id > owner")
              .groupBy("doc_id").agg(F.collect_list("start").alias("windows")))
    return later.join(single, "doc_id", "full")


def _kept(text: str, paths, windows, window: int) -> tuple[int, int, str]:
    """Words of the text, words removed, and the text that stays."""
    data = text.encode()
    words = word_hashes(data)
    plain = data.split()
    if len(words) < window:
        return len(words), 0, b" ".join(plain).decode()
    at = np.arange(len(words) - window + 1)
    gone = np.ones(len(at), dtype=bool)
    gone[np.unique(span_hashes(words, at, at + window), return_index=True)[1]] = False
    if paths is not None:
        _, content, starts, counts = _paths(words, window)
        gone |= np.repeat(np.isin(content, np.asarray(paths, dtype=np.int64).astype(np.uint64)), counts)
    if windows is not None:
        gone[np.asarray(windows, dtype=np.int64)] = True
    if not gone.any():
        return len(words), 0, b" ".join(plain).decode()
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, at[gone], 1)
    np.add.at(cover, at[gone] + window, -1)
    stays = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    return len(words), len(words) - len(stays), b" ".join([plain[i] for i in stays]).decode()


def repeated_passages_frame(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words removed, and the text that stays, words joined by one space.

    A word goes if a run of ``window`` words around it also starts earlier: in
    a smaller doc_id, or earlier in the same document.  A null text has no
    words.  Rows without a doc_id are left out; rows sharing one are one
    document (its greatest text).  No rows give no rows, and other columns are
    ignored.
    """
    docs = one_row_per_id(docs, "doc_id", "text")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [(d, *_kept(t or "", p, w, window)) for d, t, p, w in zip(b["doc_id"], b["text"], b["paths"], b["windows"])]
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(repeated_passages(docs, window), "doc_id", "left").mapInPandas(
        apply, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of 20 words or more that an earlier text holds."""
    out = repeated_passages_frame(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
