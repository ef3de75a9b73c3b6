"""Similarity join on word shingles by token-combination prefixes.

The tokens of a document are its distinct shingles. Two documents that share
``SIMILARITY`` percent of their tokens can differ in few, so they agree on many
of their first tokens in any order that holds for all documents. Each document
therefore offers a prefix: the tokens it may lose and some more.

Of the prefix, the rarest tokens are indexed, rare ones singly and frequent
ones in combinations of two. A passage that many documents share is then left
out by documents that are otherwise different, and a frequent token alone makes
no candidates. Combinations are formed within parts of the frequent tokens, so
their number grows with the length of a document and not with its square. A
combination needs one more shared token in its part than a single token does,
and the indexed prefix is extended until this is made up for.

Candidates are verified on the full sets; see ``linking``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.linking import connect, sketch, without
from tallyflow.llm.shingles import MULTIPLIER, mixed, shingle_set
from tallyflow.llm.storage import discard, materialize

# Least percentage of shingles that linked documents share.
SIMILARITY = 80
# Tokens that more documents offer than this are indexed in combinations.
RARE = 32
# Documents of up to this many tokens combine all of their frequent tokens, longer ones within parts.
PART_TOKENS = 16


def lost(n: np.ndarray) -> np.ndarray:
    """Most tokens of ``n`` that a similar document can lack."""
    return n - -(-SIMILARITY * n // 100)


def offered(n: np.ndarray) -> np.ndarray:
    """Length of the prefix that a document of ``n`` tokens offers."""
    return np.minimum(n, lost(n) + n // 8 + 2)


def shared(n: np.ndarray) -> np.ndarray:
    """Tokens that the prefixes of a document of ``n`` tokens and of any similar one share at least."""
    smallest = -(-SIMILARITY * n // 100)
    return offered(smallest) - lost(smallest)


def levels(n: int) -> list[int]:
    """Size classes, by powers of two, that a document of ``n`` tokens has similar documents in common with."""
    own = n.bit_length() - 1
    return [own, own + 1] if 100 * n >= SIMILARITY * 2 ** (own + 1) else [own]


def parts(level: int) -> int:
    """Number of parts, a power of two, that documents of a size class deal their frequent tokens into."""
    return max(1, 2 ** level // PART_TOKENS)


def index_of(n: int, tokens: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Index entries of a document of ``n`` tokens.

    ``tokens`` are those of its prefix that other documents offer too, with the
    number of documents that do. The others come first, being the rarest.
    """
    order = np.lexsort((tokens, frequency))
    tokens, frequent = tokens[order], frequency[order] > RARE
    needed = int(offered(n) - shared(n)) + 1 - int(offered(n) - len(tokens))
    if needed <= 0:
        return np.zeros(0, np.uint64)
    entries = [tokens[~frequent][:needed]]
    tokens, needed = tokens[frequent], needed - int((~frequent).sum())
    for level in levels(n) if needed > 0 else ():
        part = (tokens >> np.uint64(7)) & np.uint64(parts(level) - 1)
        # The first token of a part counts for nothing, each further one for one.
        counts = np.ones(len(part), int)
        counts[np.unique(part, return_index=True)[1]] = 0
        used = int(np.searchsorted(np.cumsum(counts), needed)) + 1
        by_part = np.argsort(part[:used], kind="stable")
        chosen, edges = tokens[:used][by_part], np.flatnonzero(np.diff(part[:used][by_part])) + 1
        for group in np.split(chosen, edges):
            one, other = np.triu_indices(len(group), 1)
            low, high = np.minimum(group[one], group[other]), np.maximum(group[one], group[other])
            entries.append(mixed((low * MULTIPLIER + high) * MULTIPLIER + np.uint64(level)))
    return np.concatenate(entries)


def _offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its size, a digest and a sketch of its set, and the prefix it offers."""
    for batch in batches:
        rows = []
        for text in batch.column(1):
            tokens = shingle_set(text.as_py())
            n = len(tokens)
            if n:
                prefix = tokens[:int(offered(n))].view(np.int64)
                rows.append((n, xxhash.xxh3_128_digest(tokens.tobytes()), sketch(tokens).tobytes(), prefix.tobytes()))
            else:
                rows.append((0, None, None, None))
        sizes, *others = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(c, pa.binary()) for c in others)],
            ["doc_id", "n_shingles", "content", "sketch", "prefix"],
        )


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            prefixes = batch.column(1).slice(at, 500).to_pylist()
            ids = np.repeat(batch.column(0).slice(at, 500).to_numpy(), [len(p) // 8 for p in prefixes])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(prefixes), np.int64)), pa.array(ids)], ["token", "id"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, n, tokens in zip(*(batch.column(i) for i in range(3)), strict=True):
            pairs = tokens.values.flatten()
            found = index_of(n.as_py(), pairs[0].to_numpy().view(np.uint64), pairs[1].to_numpy())
            if len(found):
                ids = np.full(len(found), name.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids)], ["entry", "id"])


def find_similar(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) linked by sharing 80 % of their five-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id
    reachable over links, its own included). No link is missed.

    A text of fewer than five words is one shingle. Null and empty texts are
    linked with nothing. Rows that share an id count as one document. A row
    without an id belongs to the documents with the same shingles, or to none.
    Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    offers = materialize(
        texts.mapInArrow(_offers, "doc_id long, n_shingles long, content binary, sketch binary, prefix binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "offers",
    )
    sizes = materialize(offers.select("doc_id", "n_shingles", "content", "row"), "sizes")
    # Of documents with equal shingles the one with the smallest id stands for all.
    shingled = "n_shingles > 0 AND doc_id IS NOT NULL"
    known = sizes.where(shingled)
    lowest = known.groupBy("content").agg(F.min(F.struct("doc_id", "row")).alias("lowest")).select("lowest.row")
    copies = materialize(known.join(lowest, "row", "left_anti").select(F.col("row").alias("id")), "copies")
    classes = materialize(
        without(offers.where(shingled).withColumnRenamed("row", "id"), copies).select(
            F.col("doc_id").alias("id"), "content", "n_shingles", "sketch", "prefix"
        ),
        "classes",
    )
    discard(offers)
    tokens = classes.select("id", "prefix").mapInArrow(_tokens, "token long, id long")
    frequencies = materialize(
        tokens.groupBy("token").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1"), "frequencies"
    )
    # Grouped by document: a group is never longer than the text it comes from.
    prefixes = tokens.join(frequencies, "token").groupBy("id").agg(F.collect_list(F.struct("token", "frequency")).alias("tokens"))
    entries = materialize(
        classes.select("id", "n_shingles").join(prefixes, "id").select("id", "n_shingles", "tokens")
        .mapInArrow(_entries, "entry long, id long"),
        "entries",
    )
    without_prefix = materialize(classes.drop("prefix"), "classes")
    discard(frequencies, classes)
    groups = connect(entries, without_prefix, texts.withColumnRenamed("doc_id", "id"), SIMILARITY)
    discard(entries)

    found = materialize(
        without_prefix.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component_id")), "groups"
    )
    discard(without_prefix)
    return sizes.join(found, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
