"""Exact deduplication with streaming state.

Texts land in a content folder, from which a stream reads only digests. Its
keyed state (RocksDB, so on disk; no watermark, so nothing expires) holds for
each digest the smallest document id, the place of that document's content and
the number of copies. Later runs with the same ``root`` continue that state and
recognise copies of documents seen before.

A digest only proposes a copy: the full bytes of all texts behind a digest are
compared before copies are dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import fs
from tallyflow.llm.storage import discard, materialize
from tallyflow.session import run_folder
from tallyflow.streaming import runner

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CONTENT = "doc_id long, digest binary, text string"
STATE = "digest binary, first struct<doc_id: long, file: string, row: long>, copies long"
# Content files a micro-batch covers; it reads their digests only.
BATCH_BYTES = 64 << 30
# Digests with copies that are sent to every task, at 32 bytes each, so that no other texts are shuffled.
DIGESTS_AT_HAND = 200_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalized(text: Column) -> Column:
    """Each run of ASCII white space becomes one blank; null becomes the empty text."""
    plain = F.coalesce(text, F.lit(""))
    # Most texts have single blanks only between line breaks: rewrite only where needed.
    return F.when(plain.rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace(plain, WHITE_SPACE, " ")).otherwise(plain)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _state_session(spark: SparkSession) -> SparkSession:
    """A session of its own, so that the caller's settings stay as they are."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Many small stores: do not set disk space aside for each.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "200")
    return session


def _located(rows: DataFrame) -> DataFrame:
    """Adds ``first``: the document id and where its content lies."""
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select("*", place.alias("first"))


def _first_and_copies(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("copies"))


def update_state(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over content that is new below ``root``; return the state of every digest.

    Copies are combined in each task before the shuffle, so a text that makes
    up a third of the rows reaches its state as one row per task.
    """
    session = _state_session(spark)
    rows = session.readStream.schema(CONTENT).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{root}/content/*")
    seen = _first_and_copies(_located(rows), "digest")

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/state/batch={batch}")

    query = runner.start(seen.writeStream.outputMode("update").foreachBatch(publish), f"{root}/checkpoint")
    query.awaitTermination()
    changes = spark.read.schema(f"{STATE}, batch long").parquet(f"{root}/state")
    if len(fs.list_folders(spark, f"{root}/state")) == 1:
        return changes.drop("batch")
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("first", "copies"), "batch").alias("now"))
    return latest.select("digest", "now.first", "now.copies")


def deduplicate(docs: DataFrame, root: str | None = None, digest=sha256) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) by equal normalised text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id with the
    same text), ``group_size``, ``kept``, ``digest``. With a ``root`` that
    earlier runs used, documents of those runs count as well.

    Null and empty texts are equal to each other. A null id counts as smallest.
    Of rows that repeat id and text one is kept. Other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    own_root = root is None
    root = root or run_folder(spark, "exact-dedup")
    run = uuid.uuid4().hex
    texts = docs.select(F.col("doc_id").cast("long"), normalized(F.col("text")).alias("text"))
    landed = f"{root}/content/{run}"
    texts.select("doc_id", digest(F.col("text")).alias("digest"), "text").write.option("compression", "zstd").parquet(landed)
    state = update_state(spark, root)
    arrived = spark.read.schema(CONTENT).parquet(landed)

    # Grouping by the text itself compares full bytes; copies collapse before the shuffle.
    everything = spark.read.schema(CONTENT).parquet(f"{root}/content/*")
    hits = materialize(state.where("copies > 1").select("digest").join(arrived.select("digest"), "digest", "left_semi"), "hits")
    compared = everything.select("digest", "text")
    if hits.count() <= DIGESTS_AT_HAND:
        compared = compared.join(F.broadcast(hits), "digest", "left_semi")
    clashing = materialize(
        compared.distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"), "clashes"
    )
    discard(hits)

    ours = _located(arrived).withColumnRenamed("first", "own")
    if clashing.isEmpty():
        grouped = ours.drop("text").join(state, "digest")
    else:
        # Different texts behind one digest: group those rows by digest and text.
        apart = _first_and_copies(_located(everything).join(clashing, "digest", "left_semi"), "digest", "text")
        together = ours.join(clashing, "digest", "left_anti").drop("text").join(state, "digest")
        grouped = together.unionByName(ours.join(apart, ["digest", "text"]).drop("text"))
    groups = materialize(grouped.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("own") == F.col("first")).alias("kept"),
        "digest",
    ), "copies")
    discard(clashing)
    if own_root:
        # No later run will compare these texts.
        fs.delete(spark, f"{root}/content")
    return groups
