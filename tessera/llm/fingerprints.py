"""Positional document fingerprints from closed syncmers.

A stretch of K bytes is an anchor if its smallest inner stretch of S bytes is
its first or its last.  That depends on the K bytes alone, so an edit changes
only the anchors it touches, and what two texts share gives the same anchors
in the same order in both.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import one_row_per_id
from .words import mix

#: Bytes of an anchor and of the inner stretches, which are read as 32-bit numbers.  Any 2K - S - 1 = 27 bytes in a row
#: hold a whole anchor, so that short texts and texts with an edit every few words still share some.
K, S = 16, 4
_PIECE = 1 << 20
#: Pairs of equal anchors, for each anchor, that are followed one by one; more are compared as bits of long integers.
FEW_PAIRS = 8
#: Bits of such an integer.
ROW_BITS = 1 << 13


def _anchors(data: bytes) -> np.ndarray:
    inner = np.ndarray(len(data) - S + 1, dtype="<u4", buffer=data, strides=(1,)).astype(np.uint64)
    order = mix(inner * np.uint64(0x9E3779B97F4A7C15))
    span, least, reach = K - S + 1, order, 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    at = np.flatnonzero((least == order[:len(least)]) | (least == order[span - 1:]))
    whole = np.zeros(len(at), dtype=np.uint64)
    for i in range(0, K, S):
        whole = mix(whole + inner[at + i])
    return (whole >> np.uint64(32)).astype("<u4")


def fingerprint(text: str | None) -> np.ndarray:
    """The 32-bit hashes of a text's anchors in order; a text too short for one is a single anchor."""
    data = (text or "").encode()
    if len(data) < K:
        return np.frombuffer(hashlib.sha1(data).digest()[:4], "<u4") if data else np.zeros(0, "<u4")
    cuts = range(0, len(data) - K + 1, _PIECE)
    found = np.concatenate([_anchors(data[i:i + _PIECE + K - 1]) for i in cuts])
    return found if len(found) else np.frombuffer(hashlib.sha1(data).digest()[:4], "<u4")


def _same_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[:n] != b[:n])
    return int(apart[0]) if len(apart) else n


def common_anchors(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest sequence of anchors, repeated ones included, that stands in both in the same order.

    Time grows with the pairs of equal anchors, or where many repeat, with the
    product of both lengths at thousands of pairs a step.
    """
    start = _same_start(a, b)
    a, b = a[start:], b[start:]
    end = _same_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    a, b = a[np.isin(a, b)].tolist(), b[np.isin(b, a)].tolist()
    places = defaultdict(list)
    for j in reversed(range(len(b))):
        places[b[j]].append(j)
    if sum(len(places[x]) for x in a) <= FEW_PAIRS * len(a):
        chain: list[int] = []
        for x in a:
            for j in places[x]:
                at = bisect_left(chain, j)
                chain[at:at + 1] = [j]
        return start + end + len(chain)
    # a row of the table of common lengths is one integer: its zero bits are the places where the length grows
    found, carry = 0, bytearray(len(a))
    for first in range(0, len(b), ROW_BITS):
        part, equal = b[first:first + ROW_BITS], defaultdict(int)
        for j, x in enumerate(part):
            equal[x] |= 1 << j
        row = full = (1 << len(part)) - 1
        for i, x in enumerate(a):
            met = row & equal.get(x, 0)
            if met or carry[i]:
                total = row + met + carry[i]
                carry[i] = total >> len(part)
                row = total & full | row - met
        found += len(part) - row.bit_count()
    return start + end + found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two fingerprints have in common in the same order, 0 to 1; empty ones are alike."""
    return 2 * common_anchors(a, b) / (len(a) + len(b)) if len(a) or len(b) else 1.0


def _text(print_: np.ndarray) -> str:
    return base64.b64encode(print_.tobytes()).decode()


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt into id ranges, each sorted by falling doc_id and ended by the first row of the next.

    The closing row has ``guest`` true.  Texts are shuffled once; of the order
    itself only one row per range passes through the driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)}) if n > 1 else []
    wide = max(1, int(len(cuts) ** 0.5))
    coarse, fine = F.array(*map(F.lit, cuts[::wide])), F.array(*[F.array(*map(F.lit, cuts[i:i + wide])) for i in range(0, len(cuts), wide)])
    below = lambda a: F.size(F.filter(a, lambda x: x <= F.col("doc_id")))
    # ranges are found in two steps, so that many ranges stay cheap
    part = F.when(below(coarse) == 0, 0).otherwise((below(coarse) - 1) * wide + below(F.get(fine, below(coarse) - 1))) if cuts else F.lit(0)
    ranged = docs.withColumn("part", part.cast("int"))
    heads = ranged.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    into = spark.createDataFrame([(h.doc_id, heads[(i + 1) % len(heads)].part) for i, h in enumerate(heads)], "doc_id bigint, host int")
    hosts = F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), "part"),
                                    F.when(F.col("host").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("host").alias("part")))))
    dealt = ranged.join(F.broadcast(into), "doc_id", "left").select("doc_id", "text", F.explode(hosts).alias("at")).select("doc_id", "text", "at.*")
    return dealt.repartition(n, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for b in batches:
        out = []
        for doc_id, text, guest, part in zip(b["doc_id"], b["text"], b["guest"], b["part"]):
            text = text or ""
            found = fingerprint(text)
            if last and last[3] == part:
                before, own, own_print, _ = last
                half = len(own) // 2
                edited = own[:len(own) - half] + text[:half]
                new = fingerprint(edited)
                out.append((before, len(own), hashlib.sha256(edited.encode()).hexdigest(), _text(own_print), _text(new),
                            likeness(own_print, new), likeness(own_print, found)))
            last = None if guest else (doc_id, text, found, part)
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprints_frame(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with the original.

    The edited copy ends in the beginning of the next document by falling
    doc_id (after the last one, the first).  Null texts are empty; an empty
    text has an empty fingerprint.  Rows without a doc_id are left out; rows
    sharing one are one document (its greatest text).  No rows give no rows,
    and other columns are ignored.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    return with_next_document(docs).mapInPandas(_compare, schema)


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to a neighbour."""
    return fingerprints_frame(read_table(spark, sf_dir, "documents"))
