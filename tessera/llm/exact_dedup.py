"""Exact duplicates of whole texts by deterministic block naming.

Texts are cut into fixed-size blocks.  Distinct blocks are put in order and
get integer names; adjacent names are then paired and the distinct pairs named
in the same way, until every document has a single name.  Two documents have
the same name at the same level exactly when their texts are identical: names
come from comparing contents, and a hash only decides where a block is sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .common import one_row_per_id

#: Code points in a block; most documents are one block, so few need pairing.
BLOCK_CHARS = 8192

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _blocks(text: Column, size: int) -> Column:
    cut = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % size), F.lit(0))
    return F.when(F.length(text) == 0, F.array(F.lit(""))).otherwise(cut)


def _integer_names(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct ``keys``, numbered in their order and written, so that a name never changes once used."""
    ordered = rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def _named(rows: DataFrame, *keys: str) -> DataFrame:
    """Each document's list of ``keys`` (rows of doc_id, place and keys) as a list of names."""
    named = rows.join(_integer_names(rows, *keys), list(keys))
    lists = named.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "name"))).alias("names"))
    return materialize(lists.select("doc_id", F.col("names.name").alias("names")), "named")


def _told_apart(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``twin``: 0, or the block's rank among different blocks that share its hash.

    Contents are compared once, grouped by hash and content, which combines
    repeated blocks before the shuffle.
    """
    contents = blocks.select("hash", "block").distinct()
    shared = materialize(contents.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    placed = blocks.select("doc_id", "place", "hash")
    if shared.isEmpty():
        return placed.withColumn("twin", F.lit(0))
    ranked = contents.join(shared, "hash").withColumn(
        "twin", F.row_number().over(Window.partitionBy("hash").orderBy("block")))
    clashing = blocks.join(shared, "hash", "left_semi").join(ranked, ["hash", "block"])
    return (placed.join(shared, "hash", "left_anti").withColumn("twin", F.lit(0))
            .unionByName(clashing.select("doc_id", "place", "hash", "twin")))


def text_identities(docs: DataFrame, block_chars: int = BLOCK_CHARS, hash_bits: int = 64) -> DataFrame:
    """(doc_id, level, name): equal for two documents exactly when their texts are.

    ``docs`` has one row per doc_id; a null text counts as empty.  A smaller
    ``hash_bits`` changes the work, not the result.
    """
    blocks = docs.select("doc_id", F.posexplode(_blocks(F.coalesce("text", F.lit("")), block_chars)).alias("place", "block"))
    blocks = blocks.withColumn("hash", F.shiftrightunsigned(F.xxhash64("block"), 64 - hash_bits))
    names, level, done = _named(_told_apart(blocks), "hash", "twin"), 0, []
    while True:
        done.append(names.where(F.size("names") == 1).select("doc_id", F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        longer = names.where(F.size("names") > 1)
        if longer.isEmpty():
            break
        halves = F.transform(F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
                             lambda i: F.struct(F.get("names", 2 * i).alias("left"),
                                                F.coalesce(F.get("names", 2 * i + 1), F.lit(-1)).alias("right")))
        pairs = longer.select("doc_id", F.posexplode(halves).alias("place", "pair")).select("doc_id", "place", "pair.*")
        names, level = _named(pairs, "left", "right"), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates_frame(docs: DataFrame, **how) -> DataFrame:
    """One row per document: the copy that stays (the largest doc_id), the group's size, and the text's digest.

    Null texts are empty texts, and all empty texts are equal.  Rows without a
    doc_id are left out; rows sharing one are one document (its greatest text).
    No rows give no rows, and other columns are ignored.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    same = text_identities(docs, **how)
    groups = same.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = same.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return found.join(digests, "doc_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are byte-for-byte copies of another, and which copy stays."""
    return exact_duplicates_frame(read_table(spark, sf_dir, "documents"))
