"""Cleans a corpus and packs it for training.

Each stage is a function of ``(spark, docs, folder)``; ``folder`` holds the
side tables (``labels``, ``benchmark``). The result of a stage is written as
Parquet and read again as the ``docs`` of the next. All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from tallyflow.llm.storage import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic by the language models; null and empty texts are judged alike."""
    scores = toxicity.score(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with the same text: the one with the smallest id, once if its row repeats."""
    # An id may stand for several texts, and a row may repeat, so rows are told by id and text.
    rows = exact_dedup.deduplicate(docs).groupBy(F.struct("doc_id", "digest").alias("_row"))
    copies = materialize(
        rows.agg(F.max("kept").alias("_stays"), F.count(F.lit(1)).alias("n")).where("NOT _stays OR n > 1").drop("n"), "copies"
    )
    digest = exact_dedup.sha256(exact_dedup.normalized(F.col("text")))
    keyed = docs.withColumn("_row", F.struct(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")))
    single = keyed.join(copies, "_row", "left_anti")
    repeated = keyed.join(copies.where("_stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_dedup.find_near_duplicates(docs).where(~F.col("kept")))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of the documents that are left."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
