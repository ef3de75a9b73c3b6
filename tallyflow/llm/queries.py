"""The operators applied to whole tables, with the columns reports and checks read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (
    decontamination,
    exact_dedup,
    infilling,
    jaccard_join,
    license_rules,
    main_text,
    near_dedup,
    packing,
    ranked_search,
    secret_ledger,
    sharding,
    toxicity,
)
from tallyflow.llm import personal_data as pii
from tallyflow.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as power-of-two pieces, with a checksum of each piece's token ids."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    groups = exact_dedup.deduplicate(_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards along a Hilbert curve over language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = sharding.shard(docs, ["lang", "source", "n_chars"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    kinds = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[_count("spans", k) for k in kinds],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds a secret; equal documents are scanned once."""
    kinds = ("assign", "access", "hex")
    versions = _table(spark, folder, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = secret_ledger.scan(versions, run_folder(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("path").alias("doc_id"), *[_count("spans", k) for k in kinds],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document refers to, and how surely."""
    found = license_rules.find_licenses(_table(spark, folder, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    base = F.transform("places", lambda p: p["label"])
    certainty = F.array_max(F.transform("detections", lambda d: d["certainty"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform("detections", lambda d: d["label"]))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(certainty, F.lit(0.0))).cast("double").alias("score"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the labelled ones."""
    return toxicity.score(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    texts = main_text.extract(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_dedup.find_near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the similarity."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with four fifths of their shingles in common that each document belongs to."""
    return jaccard_join.find_similar(_table(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with checksums of the example and of the text it gives back."""
    examples = infilling.rearrange(_table(spark, folder, "documents"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that have most in common with each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
