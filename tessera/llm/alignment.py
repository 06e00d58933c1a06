"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how usual each pairing is.

Both tokenizers cut a text at its spaces, so words are aligned once for all
their occurrences.  Tokens become Arrow tables with the byte offset at which
each ends; an outer join of the two on that offset gives the shared borders,
and, with the gaps filled from the next row, every pair of tokens that overlap.
Pairs are counted per block of documents, and Spark adds the counts up and
brings back to each block the totals of the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .tokens import Numbered, byte_level_tokens, piece_tokens, unit_ids

#: Characters of text in a block, unless one text alone has more.
BLOCK_CHARS = 2_000_000
#: Words whose alignment a Python worker remembers.
REMEMBERED = 300_000
#: Both ids of a pair in one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 20

_WORDS = pa.schema([("valid", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                    ("links", pa.list_(pa.int64())), ("groups", pa.string())])


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _joined(arrays: pa.ListArray) -> pa.Array:
    return pc.binary_join(arrays, pa.scalar("", arrays.type.value_type))


def align(a: np.ndarray, sizes_a: np.ndarray, lengths_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray, lengths_b: np.ndarray) -> pa.Table:
    """Align the tokens of many words: ids in a row, how many each word has, and every token's length in bytes.

    Both must cover the same bytes of each word.  Per word: the number of
    groups between shared borders, the overlapping pairs in order, and the
    groups written as ``a1,a2|b1;``.
    """
    sides = [pa.table({"end": np.cumsum(lengths), name: np.arange(len(ids))}) for name, ids, lengths in (("a", a, lengths_a), ("b", b, lengths_b))]
    met = sides[0].join(sides[1], "end", join_type="full outer").sort_by("end")
    shared = pc.and_(met["a"].is_valid(), met["b"].is_valid()).to_numpy(zero_copy_only=False)
    at_a, at_b = (pc.fill_null_backward(met[side].combine_chunks()).to_numpy() for side in "ab")
    word_a, word_b = (np.repeat(np.arange(len(s)), s) for s in (sizes_a, sizes_b))
    group_ends = met["end"].to_numpy()[shared]
    # tokens of a group: all of a, then all of b; the last of each is followed by another mark
    of_a, of_b = (2 * np.searchsorted(group_ends, side["end"].to_numpy()) + i for i, side in enumerate(sides))
    turn = np.concatenate([of_a, of_b])
    order = np.argsort(turn, kind="stable")
    last = np.append(np.diff(turn[order]) != 0, True)
    marks = np.where(last, np.where(turn[order] % 2 == 0, 1, 2), 0)
    written = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.string()), pa.array([",", "|", ";"]).take(pa.array(marks)), "")
    in_word = lambda words: np.bincount(words, minlength=len(sizes_a))
    return pa.table({
        "n_a": sizes_a, "n_b": sizes_b, "n_groups": in_word(word_a[at_a[shared]]),
        "links": _lists(in_word(word_a[at_a]), pa.array(a[at_a].astype(np.int64) * PAIR + b[at_b])),
        "groups": _joined(_lists(sizes_a + sizes_b, written)),
    })


class WordAligner:
    """Alignments of words by number, made when a word is first seen."""

    def __init__(self, first_file: str, second_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first, second = Tokenizer.from_file(first_file), sentencepiece.SentencePieceProcessor(model_file=second_file)
        first.encode_special_tokens = True
        encode = (lambda texts: [x.ids for x in first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
                  lambda texts: second.encode(texts, num_threads=1))
        tokens = [byte_level_tokens(first), piece_tokens(second)]
        self.coders = [(e, np.array([t.startswith(b" ") for t in found]), pa.array(found, pa.binary())) for e, found in zip(encode, tokens)]
        self.clear()

    def clear(self) -> None:
        self.number, self.table = Numbered(), _WORDS.empty_table()

    def _learn(self, words: list[str]) -> None:
        """Add ``words`` to the table; one that a tokenizer does not give back byte for byte is not valid and has no tokens."""
        texts = pa.array([" " + w for w in words], pa.string()).cast(pa.binary())
        coded, valid = [], np.ones(len(words), dtype=bool)
        for encode, opens, tokens in self.coders:
            ids, sizes = unit_ids(words, encode, opens)
            pieces = tokens.take(pa.array(ids))
            valid &= pc.equal(_joined(_lists(sizes, pieces)), texts).to_numpy(zero_copy_only=False)
            coded.append((ids, sizes, pc.binary_length(pieces).to_numpy()))
        sides = []
        for ids, sizes, lengths in coded:
            kept = np.repeat(valid, sizes)
            sides += [ids[kept], np.where(valid, sizes, 0), lengths[kept]]
        found = align(*sides).append_column("valid", pa.array(valid)).select(_WORDS.names).cast(_WORDS)
        self.table = pa.concat_tables([self.table, found]).combine_chunks()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts in a row, and how many each text has; an empty text has none."""
        if len(self.number) > REMEMBERED:
            self.clear()
        numbers, new = self.number(texts)
        if new:
            self._learn(new)
        sizes = np.array([len(one) for one in numbers], dtype=np.int64)
        return np.fromiter(chain.from_iterable(numbers), dtype=np.int64, count=int(sizes.sum())), sizes


@lru_cache(maxsize=1)
def _aligner(first_file: str, second_file: str) -> WordAligner:
    """One aligner for all tasks that a Python worker runs."""
    return WordAligner(first_file, second_file)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive stretches of the given sizes."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


#: What a row of a block is, in the order in which they are needed: pairs of ids, words made of pairs, and documents made of words.
PAIRS, WORDS, DOCUMENTS = range(3)
#: Pairs or words in one row.
ROW_ITEMS = 4096
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ROW = pa.schema([("block", pa.string()), ("kind", pa.int32()), ("place", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                  ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                  ("parts", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32()))])
_ROW_TYPE = ("block string, kind int, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string,"
             " pairs array<bigint>, counts array<bigint>, parts array<int>, sizes array<int>")


def _rows(block: str, kind: int, **columns: pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns |= {"block": pa.repeat(block, n), "kind": pa.repeat(pa.scalar(kind, pa.int32()), n), "place": pa.array(np.arange(n, dtype=np.int32))}
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in _ROW], schema=_ROW)


def _cut(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.ListArray:
    """Items in lists of ``ROW_ITEMS``; with ``sizes``, an item is so many of the values."""
    ends = np.append(np.arange(0, len(values) if sizes is None else len(sizes), ROW_ITEMS), len(values) if sizes is None else len(sizes))
    return _lists(np.diff(ends if sizes is None else np.append(0, np.cumsum(sizes))[ends]), pa.array(values))


def _block(aligner: WordAligner, doc_ids: pa.Array, texts: list[str]) -> Iterator[pa.RecordBatch]:
    """A block's documents with their words by number, its words with their pairs by number, and its pairs with their counts."""
    numbers, sizes = aligner(texts)
    valid = _sums(~aligner.table["valid"].to_numpy(zero_copy_only=False)[numbers], sizes) == 0
    numbers, sizes = numbers[np.repeat(valid, sizes)], np.where(valid, sizes, 0)
    written = aligner.table["groups"].combine_chunks().take(pa.array(numbers))
    at, text = np.frombuffer(written.buffers()[1], np.int32)[:len(numbers) + 1] if len(numbers) else np.zeros(1, np.int32), memoryview(written.buffers()[2] or b"")
    digests = [hashlib.sha256(text[at[z - n]:at[z] - 1]).hexdigest() if n else "" for z, n in zip(np.cumsum(sizes), sizes)]
    words, numbers, times = np.unique(numbers, return_inverse=True, return_counts=True)
    own = aligner.table.take(pa.array(words)).combine_chunks()
    links = own["links"].combine_chunks()
    link_sizes, parents = pc.list_value_length(links).to_numpy(), pc.list_parent_indices(links).to_numpy()
    pairs = pc.dictionary_encode(links.flatten())
    counts = pa.table({"pair": pairs.indices, "n": times[parents]}).group_by("pair").aggregate([("n", "sum")]).sort_by("pair")
    per_word = {c: own[c].to_numpy() for c in _COUNTS[:3]} | {"n_links": link_sizes}
    block = uuid.uuid4().hex
    yield _rows(block, PAIRS, pairs=_cut(pairs.dictionary.to_numpy()), counts=_cut(counts["n_sum"].to_numpy()))
    yield _rows(block, WORDS, parts=_cut(pairs.indices.to_numpy(), link_sizes), sizes=_cut(link_sizes))
    yield _rows(block, DOCUMENTS, doc_id=doc_ids, groups_sha256=pa.array(digests, pa.string()), parts=_lists(sizes, pa.array(numbers)),
                **{c: pa.array(_sums(values[numbers], sizes)) for c, values in per_word.items()})


def aligned_blocks(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Blocks of documents with all that depends on the documents alone, in rows for pairs, words and documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first_file, second_file)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            blocks = np.cumsum(pc.utf8_length(texts).to_numpy()) // BLOCK_CHARS
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            for a, z in zip(starts, [*starts[1:], len(texts)]):
                yield from _block(aligner, batch["doc_id"].slice(a, z - a), texts.slice(a, z - a).to_pylist())

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _ROW_TYPE)


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, with its links' totals: those of a block's pairs, added up by word and then by document.

    The rows of a block follow each other: pairs, which have their total in
    ``counts`` and in ``pairs`` whether it is the best, then words, then documents.
    """
    block, of_pairs, of_words = None, [], []
    for batch in batches:
        keys = batch.select(["block", "kind"]).to_pandas()
        starts = np.flatnonzero((keys != keys.shift()).any(axis=1))
        for a, z in zip(starts, [*starts[1:], len(batch)]):
            rows, kind = batch.slice(a, z - a), keys["kind"][a]
            if keys["block"][a] != block:
                block, of_pairs, of_words = keys["block"][a], [], []
            pairs, counts, parts, sizes = (rows[c].flatten().to_numpy() for c in ("pairs", "counts", "parts", "sizes"))
            if kind == PAIRS:
                of_pairs.append(np.stack([pairs, counts]))
            elif kind == WORDS:
                of_words.append([_sums(values[parts], sizes) for values in np.concatenate(of_pairs, axis=1)])
            else:
                words = np.concatenate(of_words, axis=1) if of_words else np.zeros((2, 0), np.int64)
                best, total = (pa.array(_sums(values[parts], pc.list_value_length(rows["parts"]).to_numpy())) for values in words)
                yield pa.RecordBatch.from_arrays([rows[c] for c in ("doc_id", *_COUNTS)] + [best, total, rows["groups_sha256"]],
                                                 names=["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokenizers_frame(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """How a byte-level BPE and a piece vocabulary cut each text: one row per document.

    Tokens of the two that overlap in bytes are linked.  ``n_groups`` counts
    the stretches between borders that both have; ``count_sum`` adds up how
    often each link's pair of ids is linked in the whole corpus, and
    ``n_best`` counts the links whose pair is the most usual one of its second
    id.  Null and empty texts, and texts that a tokenizer does not give back
    unchanged, have zeros and no digest.  Every row is a document of its own,
    also if its doc_id is missing or repeated; other columns are ignored, and
    no rows give no rows.
    """
    blocks = materialize(aligned_blocks(docs, first_file, second_file), "aligned")
    held = blocks.where(F.col("kind") == PAIRS).select("block", "place", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "pair"))
    held = held.select("block", "place", "at", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("best", (F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair") % PAIR))).cast("bigint"))
    found = held.join(totals, "pair").groupBy("block", "place").agg(F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("found"))
    pairs = found.select("block", F.lit(PAIRS).alias("kind"), "place", F.col("found.total").alias("counts"), F.col("found.best").alias("pairs"))
    rows = blocks.where(F.col("kind") != PAIRS).unionByName(pairs, allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", "kind", "place").mapInArrow(
        _scores, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def align_tokenizers(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents under a byte-level BPE and a piece vocabulary; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers_frame(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
