"""Packing tokenised documents into training sequences of fixed length.

Only the number of pieces of each length matters for the plan, and there are
no more lengths than tokens in a sequence.  Long lengths are put into groups
of equal cardinality and rounded up to the largest in their group; the best
mix of configurations of these few sizes comes from a linear program; actual
pieces then take the places, and best fit puts short pieces into the gaps.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .common import rank_within
from .tokens import Numbered, byte_level_tokens, plain, unit_ids

SEQUENCE_TOKENS = 2048
#: Groups of long lengths; more groups round less and take longer to plan.
GROUPS = 96
#: Lengths above this share of a sequence are long.
LONG_SHARE = 1 / 8
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 1_000_000


class TokenBytes:
    """Token ids of texts as little-endian 32-bit numbers.

    All words but a text's first have a space before them, and their ids are
    remembered.  Texts that hold one of the tokenizer's own marks, or white
    space beside their first space, go to the tokenizer as they are.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.marks = [mark.content for mark in self.tokenizer.get_added_tokens_decoder().values()]
        self.opens = np.array([token.startswith(b" ") for token in byte_level_tokens(self.tokenizer)])
        self.number, self.known = Numbered(), []

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.number) > REMEMBERED:
            self.number, self.known = Numbered(), []
        heads, rests = [], []
        for text in texts:
            head, _, rest = text.partition(" ")
            cut = rest and plain(head) and not rest[0].isspace() and not any(mark in text for mark in self.marks)
            heads.append(head if cut else text)
            rests.append(rest if cut else "")
        numbers, new = self.number(rests)
        ids, sizes = unit_ids(new, lambda found: self._ids([" " + text for text in found]), self.opens)
        ends = 4 * np.cumsum(sizes)
        data = ids.astype("<u4").tobytes()
        self.known += [data[a:z] for a, z in zip((ends - 4 * sizes).tolist(), ends.tolist())]
        return [np.array(head, dtype="<u4").tobytes() + b"".join(map(self.known.__getitem__, rest)) for head, rest in zip(self._ids(heads), numbers)]


@lru_cache(maxsize=1)
def _coder(tokenizer_file: str) -> TokenBytes:
    """One coder for all tasks that a Python worker runs."""
    return TokenBytes(tokenizer_file)


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every row: doc_id, piece, start, length and a checksum of the ids, end mark 0 included.

    A document longer than a sequence is cut so that all pieces but the first are full.
    """
    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = _coder(tokenizer_file)
        for b in batches:
            for at in range(0, len(b), 512):
                part = b.iloc[at:at + 512]
                out = []
                for doc_id, ids in zip(part["doc_id"], coder.encode([t or "" for t in part["text"]])):
                    ids += b"\0\0\0\0"
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    out += [(doc_id, i, a, z - a, zlib.crc32(memoryview(ids)[4 * a:4 * z])) for i, (a, z) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        tokenise, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _fullest(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The configuration of ``sizes`` within ``capacity`` worth most, and its worth."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.full((len(sizes), capacity + 1), -1.0)
        for g, (value, size) in enumerate(zip(values, sizes)):
            options[g, size:] = best[:capacity + 1 - size] + value
        pick = options.argmax(axis=0)
        found = options[pick, np.arange(capacity + 1)]
        better = found > best + 1e-12
        if not better.any():
            break
        picks.append(np.where(better, pick, -1))
        best = np.where(better, found, best)
    config, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            config[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return float(best[capacity]), config


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, so that nearly all of ``counts`` pieces take the fewest sequences.

    Column generation: the linear program starts from one size per sequence
    and takes in the most valuable configuration until none improves it; the
    uses are rounded down, which leaves less than one sequence per size.
    """
    basis = np.diag(capacity // sizes).astype(float)
    uses = counts / np.diag(basis)
    for _ in range(40 * len(sizes)):
        worth, config = _fullest(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, capacity)
        if worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, config.astype(float))
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        basis[:, out], uses[out] = config, step
    return [(basis[:, i].round().astype(np.int64), int(uses[i] + 1e-6)) for i in range(len(sizes)) if uses[i] >= 1]


class _Plan:
    """Runs of equally filled sequences, by the room left in them, and the places given to pieces so far."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        self.places: list[tuple[int, int, int, int]] = []
        self.used: dict[int, int] = {}

    def put(self, length: int, first: int, n: int, room: int) -> None:
        """The next ``n`` pieces of ``length`` go to sequences ``first`` onwards, one each, at the start of ``room``."""
        done = self.used.get(length, 0)
        self.places.append((length, done + 1, first, self.capacity - room))
        self.used[length] = done + n

    def keep(self, first: int, n: int, room: int) -> None:
        if n and room:
            if room not in self.runs:
                insort(self.rooms, room)
            self.runs.setdefault(room, []).append((first, n))

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def best_fit(self, length: int, n: int) -> None:
        while n:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                opened = -(-n // (self.capacity // length))
                self.keep(self.open(opened), opened, self.capacity)
                continue
            room = self.rooms[at]
            first, free = self.runs[room].pop()
            if not self.runs[room]:
                del self.runs[room], self.rooms[at]
            m = min(n, free)
            self.put(length, first, m, room)
            self.keep(first + m, free - m, room)
            self.keep(first, m, room - length)
            n -= m


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> _Plan:
    """Places for ``counts`` pieces by length."""
    plan, left = _Plan(capacity), dict(counts)
    long = [(x, n) for x, n in sorted(counts.items(), reverse=True) if capacity * LONG_SHARE < x < capacity]
    each = max(1, -(-sum(n for _, n in long) // groups))
    members: dict[int, list[list[int]]] = {}
    room_in_group, size = 0, 0
    for length, n in long:
        while n:
            if not room_in_group:
                room_in_group, size = each, length
            m = min(n, room_in_group)
            members.setdefault(size, []).append([length, m])
            room_in_group, n = room_in_group - m, n - m
    if members:
        sizes = np.array(list(members))
        demand = np.array([sum(m for _, m in members[s]) for s in members], dtype=float)
        for config, times in configurations(sizes, demand, capacity):
            slots = [int(s) for s, k in zip(sizes, config) for _ in range(k)]
            while times and all(members[s] for s in slots):
                # as many sequences as can take the same actual lengths
                heads = [members[s][0] for s in slots]
                m = min([times, *(h[1] // sum(x is h for x in heads) for h in heads)])
                if not m:
                    m, heads = 1, []
                first, room = plan.open(m), capacity
                for i, s in enumerate(slots):
                    head = heads[i] if heads else members[s][0] if members[s] else None
                    if head is None:
                        continue
                    plan.put(head[0], first, m, room)
                    left[head[0]] -= m
                    head[1] -= m
                    room -= head[0]
                    members[s] = [x for x in members[s] if x[1]]
                plan.keep(first, m, room)
                times -= m
    for length, n in sorted(left.items(), reverse=True):
        plan.best_fit(length, n)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    The plan is made from one count per length, at most ``capacity`` numbers.
    """
    spark = pieces.sparkSession
    plan = plan_sequences({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    places = spark.createDataFrame(pd.DataFrame(plan.places, columns=["length", "first", "sequence", "offset"], dtype="int64"),
                                   "length bigint, first bigint, sequence bigint, offset bigint")
    by_length = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("places"))
    drawn = pieces.withColumn("draw", F.xxhash64("doc_id", "piece", "ids_crc32"))
    ranked = rank_within(drawn, ["length"], "draw", "doc_id", "piece").join(F.broadcast(by_length), "length")
    place = F.element_at(F.filter("places", lambda p: p["first"] <= F.col("nth")), -1)
    found = ranked.withColumn("place", place)
    return found.select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("place.sequence") + F.col("nth") - F.col("place.first")).alias("sequence_id"), "place.offset")


def pack_documents_frame(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every row of ``docs``: one row per piece, with its sequence and its offset there.

    Null and empty texts are a lone end mark.  Repeated rows are packed as
    often as they occur, and rows without a doc_id like all others.  No rows
    give no rows, and other columns are ignored.
    """
    return pack_pieces(materialize(cut_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents_frame(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
