"""Near-duplicate documents by a multi-index join of MinHash signatures.

The signature of a document is a row of b-bit MinHash values; the more shingles
two documents share, the fewer values differ. The first values are split into
chunks. By the pigeonhole principle two signatures that differ in at most
``CHUNKS * (ERRORS + 1) - 1`` of them have a chunk with at most ``ERRORS``
differences, so indexing each chunk once for every value it may get wrong finds
every such pair. More distant pairs are found with high probability: a pair
that shares just three quarters of its shingles is missed about once in 90 million.

Links are confirmed on the full shingle sets, without listing all pairs of a
large group; see ``linking``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.linking import connect, sketch
from tallyflow.llm.shingles import MULTIPLIER, mixed, shingle_set
from tallyflow.llm.storage import discard, materialize

# Least percentage of shingles that near duplicates share.
SIMILARITY = 75
CHUNKS, CHUNK_VALUES, ERRORS = 24, 6, 1
SIGNATURE_VALUES = CHUNKS * CHUNK_VALUES

FACTORS = np.random.default_rng(11).integers(0, 1 << 31, SIGNATURE_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = np.random.default_rng(13).integers(0, 1 << 32, SIGNATURE_VALUES, np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit MinHash values of a set of shingles."""
    least = np.full(SIGNATURE_VALUES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, ((short[at:at + 256, None] ^ SHIFTS) * FACTORS).min(0), out=least)
    return (mixed(least.astype(np.uint64)) >> np.uint64(40)).astype(np.uint16)


def index_entries(signatures: np.ndarray) -> np.ndarray:
    """For each signature its entries: every chunk with each of its values left out."""
    columns = []
    for chunk in range(CHUNKS):
        for wrong in range(CHUNK_VALUES):
            entry = np.full(len(signatures), chunk * CHUNK_VALUES + wrong + 1, np.uint64)
            for i in range(CHUNK_VALUES):
                if i != wrong:
                    entry = mixed((entry + signatures[:, chunk * CHUNK_VALUES + i]) * MULTIPLIER)
            columns.append(entry)
    return np.stack(columns, 1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, signatures, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (contents, signatures, sketches))],
            ["doc_id", "n_shingles", "content", "signature", "sketch"],
        )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SIGNATURE_VALUES)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            entries = index_entries(_matrix(part.column(1)))
            ids = np.repeat(part.column(0).to_numpy(), entries.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(entries.ravel().view(np.int64))], ["id", "entry"])


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that share 75 % of their five-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable
    over links) and ``kept`` (whether that is the row's own id).

    A text of fewer than five words is one shingle. Null and empty texts are
    linked with nothing. Rows that share an id count as one document. A row
    without an id belongs to the documents with the same shingles, or to none.
    Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(
        texts.mapInArrow(_signed, "doc_id long, n_shingles long, content binary, signature binary, sketch binary"), "signatures"
    )
    # Documents with equal shingles are one class, combined in each task before the shuffle.
    classes = materialize(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content", "n_shingles", "signature", "sketch")
        .agg(F.min("doc_id").alias("id")),
        "classes",
    )
    sizes = materialize(signed.select("doc_id", "n_shingles", "content"), "sizes")
    discard(signed)
    entries = classes.select("id", "signature").mapInArrow(_indexed, "id long, entry long")
    groups = connect(entries, classes, texts.withColumnRenamed("doc_id", "id"), SIMILARITY)

    found = materialize(
        classes.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component_id")), "groups"
    )
    discard(classes)
    return sizes.join(found, "content", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )
