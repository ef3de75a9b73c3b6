"""Secret scan with a ledger of contents already scanned.

Every version of a file is addressed by the digest of its content. The ledger
remembers which contents each version of the rules has scanned and what it
found; only contents that are new to the rules are scanned, once each, and the
findings are joined back to every path that holds them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow import fs
from tallyflow.llm.matching import match_spans

# Kind, expression, and the fewest characters of its second group (0: no such test).
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0),
    ("hex", r"[0-9a-f]{32,}", 0),
    ("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
    ("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}", 0),
    ("url_login", r"://[^\s/:@]+:[^\s/:@]+@", 0),
)
LEDGER = "blob binary, spans array<struct<start: long, rank: int, end: long, kind: string, value: string>>"


def rules_version() -> str:
    """Changes with every change of the rules, so that new rules scan old contents again."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def _rule_spans(text: Column, rank: int, kind: str, pattern: str, least: int) -> Column:
    spans = match_spans(text, pattern)
    if least:
        spans = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["value"], pattern, 2)) >= least)
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value"),
    ))


def secret_spans(text: Column) -> Column:
    """All matches of all rules by start, then by the order of the rules."""
    return F.array_sort(F.concat(*[_rule_spans(text, rank, *rule) for rank, rule in enumerate(RULES)]))


def scan(versions: DataFrame, ledger: str) -> DataFrame:
    """Findings of each row of ``versions`` (``path``, ``content``), by way of the ledger folder.

    Returns ``path`` and ``spans`` (start, end in code points, kind, value).
    Contents that the present rules have scanned before are not scanned again.

    A null content counts as empty; a null path stays null; repeated rows are
    each reported; other columns are ignored; an empty table gives no rows.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col("content"), F.lit(""))
    blob = F.unhex(F.sha2(content, 256)).alias("blob")
    scanned = f"{ledger}/rules={rules_version()}"
    # Equal contents collapse in each task before the shuffle.
    contents = versions.select(blob, content.alias("content")).distinct()
    if fs.list_folders(spark, ledger) and fs.exists(spark, scanned):
        contents = contents.join(spark.read.schema(LEDGER).parquet(scanned).select("blob"), "blob", "left_anti")
    contents.select("blob", secret_spans(F.col("content")).alias("spans")).write.mode("append").parquet(scanned)

    # Two scans at the same time may both have recorded a content.
    recorded = spark.read.schema(LEDGER).parquet(scanned).where(F.size("spans") > 0)
    findings = recorded.groupBy("blob").agg(F.first("spans").alias("spans"))
    nothing = F.array().cast(findings.schema["spans"].dataType)
    return versions.select("path", blob).join(findings, "blob", "left").select(
        "path", F.coalesce("spans", nothing).alias("spans")
    )
