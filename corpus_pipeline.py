"""From raw documents to packed training sequences, one written table per stage.

Every stage takes the documents its predecessor kept.  All but the last return
documents; the last returns where each piece stands in which sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from tessera.sources.store import materialize
from tessera.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` as (row_id, doc): every row in a struct, beside an id that no other row has.

    That is the doc_id if every row has its own; otherwise rows are numbered,
    and written so that they keep their numbers.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if shared.isEmpty():
        return docs.select(F.col("doc_id").alias("row_id"), F.struct(*docs.columns).alias("doc"))
    return materialize(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("doc")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row_id").alias("doc_id"), "doc.text", "doc.source")


def _one_of_each(rows: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """The documents of ``rows`` that come first by ``order`` in their group; ``groups`` has row_id and group."""
    first = groups.join(rows.select("row_id", order.alias("place")), "row_id").groupBy("group").agg(F.min_by("row_id", F.struct("place", "row_id")).alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select("doc.*")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_below(docs, model, 0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts: that with the largest doc_id."""
    rows = _rows(docs)
    same = exact_dedup.exact_duplicates_frame(_texts(rows)).select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group"))
    return _one_of_each(rows, same, F.struct(F.col("doc.doc_id").isNull(), F.bitwise_not("doc.doc_id")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id."""
    rows = _rows(docs)
    near = near_dedup.near_duplicates_frame(_texts(rows)).select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("group"))
    return _one_of_each(rows, near, F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources uses them."""
    rows = _rows(docs)
    times = mixing.mix_sources_frame(_texts(rows)).where("times > 0").select(F.col("doc_id").alias("row_id"), "times")
    return rows.join(times, "row_id").select("doc", F.explode(F.sequence(F.lit(1).cast("bigint"), "times"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token pieces in sequences of 2048 tokens."""
    return packing.pack_documents_frame(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_copies", remove_copies),
    ("remove_near_copies", remove_near_copies),
    ("mix_sources", mix),
    ("pack_sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
