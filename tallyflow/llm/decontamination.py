"""Benchmark items that occur in documents.

Windows of each document get SimHash fingerprints: 64 bits that change little
when a few words change. Benchmark items get them too, over windows sized to
the item. A fingerprint is cut into three blocks, so two fingerprints that
differ in at most two bits agree in a block, and joining on each block finds
all of them. Candidates are then compared exactly: the item's five-word
shingles, weighted by how often they occur, with those of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes, word_hashes_of_all

# Window sizes in words. A document's windows begin every ``stride(size)`` words, an item's at every word.
SIZES = (1, 2, 3, 5, 8, 12, 18, 24)
BLOCKS = ((0, 21), (21, 21), (42, 22))
RADIUS = len(BLOCKS) - 1
LEAST_SIMILARITY = 0.75
WORDS_AT_ONCE = 20_000


def folded(text: str | None) -> str:
    """The text without differences of case, in any alphabet."""
    return (text or "").casefold()


def stride(size: int) -> int:
    return max(1, size // 6)


def window_class(words: int) -> int:
    """Index of the window size for an item of so many words.

    A passage that is similar enough may lose a seventh of the item's shingles.
    The windows are short enough for one to fit between the changed words.
    """
    lost = max(1, words - SHINGLE_WORDS + 1) // 7
    changes = lost // SHINGLE_WORDS
    unchanged = max(1, (words - lost % SHINGLE_WORDS - changes) // (changes + 1))
    return max(i for i, size in enumerate(SIZES) if size + stride(size) - 1 <= unchanged)


def fingerprints(words: np.ndarray, counts: np.ndarray, kinds: list[int], every_word: bool) -> Iterator[tuple]:
    """SimHash of windows of texts, given the word hashes of the texts in a row and their numbers of words.

    Yields window class, text (its number), first word and fingerprint of some
    windows at a time. Equal words of a window weigh as often as they occur.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    for at in range(0, len(words), WORDS_AT_ONCE):
        here = slice(at, at + WORDS_AT_ONCE)
        bits = np.unpackbits(words[at:at + WORDS_AT_ONCE + SIZES[-1]].view(np.uint8).reshape(-1, 8), axis=1)
        # The sums wrap around at 256; their differences over a window, which is shorter, do not suffer.
        sums = np.zeros((len(bits) + 1, 64), np.uint8)
        np.cumsum(bits, axis=0, dtype=np.uint8, out=sums[1:])
        for kind in kinds:
            size, step = SIZES[kind], 1 if every_word else stride(SIZES[kind])
            fits = left[here] >= size
            starts = np.flatnonzero(fits if step == 1 else fits & (place[here] % step == 0))
            ones = sums[starts + size] - sums[starts]
            yield kind, text[at + starts], place[at + starts], np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    first, bits = BLOCKS[block]
    return ((prints >> np.uint64(first)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _rows(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    joined = [np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in joined], names)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["item_id", "offset", "class", "print", "block", "value"]
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in names]
        for item_id, text in zip(batch.column(0), batch.column(1), strict=True):
            words = word_hashes(folded(text.as_py()))
            if not len(words):
                continue
            kind = window_class(len(words))
            for _, _, offsets, prints in fingerprints(words, np.array([len(words)]), [kind], every_word=True):
                for block in range(len(BLOCKS)):
                    row = (item_id.as_py(), offsets, kind, prints.view(np.int64), block, _block(prints, block))
                    for column, value in zip(columns, row, strict=True):
                        column.append(np.broadcast_to(value, len(prints)))
        yield _rows(columns, names)


def _similarity(doc: np.ndarray, item: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    both, place = np.unique(np.concatenate([doc, item]), return_inverse=True)
    ours = np.bincount(place[:len(doc)], minlength=len(both))
    theirs = np.bincount(place[len(doc):], minlength=len(both))
    return float(np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum())


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*batch.columns, strict=True):
            shingles: dict[int, np.ndarray] = {}
            for place in places.as_py():
                length = len(word_hashes(folded(place["item"])))
                size = min(SHINGLE_WORDS, length)
                if size not in shingles:
                    shingles[size] = shingle_hashes(folded(text.as_py()), size)
                start = max(0, place["start"])
                passage = shingles[size][start:place["start"] + length - size + 1]
                similarity = _similarity(passage, shingle_hashes(folded(place["item"])))
                if similarity >= LEAST_SIMILARITY:
                    rows.append((doc_id.as_py(), place["item_id"], start, similarity))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "start", "similarity"]
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that hold items of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` (word at which the passage
    begins, from 0) and ``similarity`` (0.75 to 1), one row per document and item.

    Null and empty texts match nothing, on either side; rows without an id are
    left out; repeated rows are reported once; other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    probes = items.mapInArrow(
        _item_windows, "item_id long, offset long, class long, print long, block long, value long"
    )
    # Which block values items have, one bit per window size: 2 ** 22 bytes per block at most.
    wanted = np.zeros((len(BLOCKS), 1 << max(bits for _, bits in BLOCKS)), np.uint8)
    known = probes.groupBy("block", "value").agg(F.bit_or(F.expr("shiftleft(1, int(class))")).alias("classes")).toArrow()
    block, value, classes = (c.to_numpy() for c in known.columns)
    wanted[block, value] = classes
    used = [kind for kind in range(len(SIZES)) if (classes >> kind & 1).any()]
    shared = spark.sparkContext.broadcast((wanted, used))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, used = shared.value
        names = ["doc_id", "start", "class", "print", "block", "value"]
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in names]
            ids, done = batch.column(0).to_numpy(), 0
            for words, counts in word_hashes_of_all(folded(text.as_py()) for text in batch.column(1)):
                for kind, text, starts, prints in fingerprints(words, counts, used, every_word=False):
                    for block in range(len(BLOCKS)):
                        values = _block(prints, block)
                        hits = np.flatnonzero(wanted[block, values] >> kind & 1)
                        row = (ids[done + text[hits]], starts[hits], kind, prints[hits].view(np.int64), block, values[hits])
                        for column, cells in zip(columns, row, strict=True):
                            column.append(np.broadcast_to(cells, len(hits)))
                done += len(counts)
            yield _rows(columns, names)

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = texts.mapInArrow(windows, "doc_id long, start long, class long, print long, block long, value long")
    pairs = found.join(probes.withColumnRenamed("print", "item_print"), ["class", "block", "value"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    )
    places = pairs.select("doc_id", "item_id", (F.col("start") - F.col("offset")).alias("start")).distinct()
    named = places.join(items.withColumnRenamed("text", "item"), "item_id")
    by_doc = named.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "start", "item")).alias("places"))
    verified = texts.join(by_doc, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _verified, "doc_id long, item_id long, start long, similarity double"
    )
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return verified.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
