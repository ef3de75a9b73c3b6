"""Fill-in-the-middle examples from documents.

A document is cut at two places and its parts are put in another order, with a
mark before each, so that a model learns to write a part from what surrounds
it. The cuts are counted in code points, while texts are stored as UTF-8.

A rolling hash cuts texts into chunks wherever the bytes before a place have a
certain look, so a passage that many documents share gives the same chunks in
all of them. What is needed of a chunk is worked out once and remembered under
its content: how many code points begin in it, and whether it holds a mark.
These summaries add up. The sums tell in which chunk a cut lies, and only that
chunk is searched for the exact place.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = re.compile(b"<[PSM]>")
# Of 100 documents, how many get another order, and how many of these begin with the suffix.
REORDERED, SUFFIX_FIRST = 90, 20

# A chunk ends where these bits of the hash are zero: every 512 bytes on average, within bounds.
CHUNK_BITS = np.uint32(0x1FF << 20)
SHORTEST, LONGEST = 64, 8192
# Bytes of chunks that a task remembers before it starts anew.
REMEMBERED = 64 << 20
# Bytes of texts that leave a task at once.
BATCH = 16 << 20

BYTE_HASHES = np.random.default_rng(17).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end, decided by the 16 bytes before each place."""
    if len(text) <= SHORTEST:
        return [len(text)] if text else []
    rolling = BYTE_HASHES[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    ends, begin = [], 0
    for end in (np.flatnonzero(rolling & CHUNK_BITS == 0) + 1).tolist():
        while end - begin > LONGEST:
            begin += LONGEST
            ends.append(begin)
        if end - begin >= SHORTEST:
            ends.append(end)
            begin = end
    ends.extend(range(begin + LONGEST, len(text), LONGEST))
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return ends


class Chunks:
    """Summaries of chunks by content: how many code points begin there, and whether they hold a mark."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, bool]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, bool]:
        # The whole chunk is the key, so chunks with equal hashes are told apart.
        found = self.known.get(chunk)
        if found is None:
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            letters = np.frombuffer(chunk, np.uint8)
            found = self.known[chunk] = int(np.count_nonzero(letters & 0xC0 != 0x80)), MARK.search(chunk) is not None
            self.size += len(chunk)
        return found


def _place(text: bytes, ends: list[int], sums: list[int], cut: int) -> int:
    """The byte at which code point number ``cut`` begins."""
    if cut == sums[-1]:
        return len(text)
    chunk = bisect_right(sums, cut)
    begin = ends[chunk - 1] if chunk else 0
    letters = np.frombuffer(text, np.uint8, ends[chunk] - begin, begin)
    return begin + int(np.flatnonzero(letters & 0xC0 != 0x80)[cut - (sums[chunk - 1] if chunk else 0)])


def rearranged(text: bytes, numbers: tuple[int, ...], chunks: Chunks) -> tuple[int, str, int | None, int | None, bytes]:
    """Length, form, length of the prefix and of the middle, and the text in its new order."""
    ends = chunk_ends(text)
    begins = [0, *ends[:-1]]
    summaries = [chunks.summary(text[begin:end]) for begin, end in zip(begins, ends, strict=False)]
    sums = list(accumulate(count for count, _ in summaries))
    n = sums[-1] if sums else 0
    # A mark may also lie across the end of a chunk.
    marked = any(mark for _, mark in summaries) or any(MARK.search(text, max(0, end - 2), end + 2) for end in ends[:-1])
    if not n or marked or numbers[2] % 100 >= REORDERED:
        return n, "plain", None, None, text
    first, second = sorted(number % (n + 1) for number in numbers[:2])
    one, other = (_place(text, ends, sums, cut) for cut in (first, second))
    prefix, middle, suffix = text[:one], text[one:other], text[other:]
    if numbers[3] % 100 < SUFFIX_FIRST:
        return n, "spm", first, second - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = Chunks()
    rows: list[tuple] = []
    size = 0

    def emit() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(
            [*arrays[:5], arrays[5].cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        )

    for batch in batches:
        for doc_id, seed, text in zip(*batch.columns, strict=True):
            digest = hashlib.sha256(seed.as_py().encode()).digest()
            numbers = tuple(int.from_bytes(digest[at:at + 4]) for at in (0, 4, 8, 12))
            rows.append((doc_id.as_py(), *rearranged(text.as_py() or b"", numbers, chunks)))
            size += len(rows[-1][-1])
            if size > BATCH:
                yield emit()
                rows.clear()
                size = 0
    yield emit()


def rearrange(docs: DataFrame, epoch: int = 1) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) as a fill-in-the-middle example.

    Returns ``doc_id``, ``n`` (code points of the text), ``form`` (``psm``:
    prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: as it
    was), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    Cuts and forms depend on ``epoch`` and ``doc_id`` alone.

    Null and empty texts and texts that hold a mark stay plain. Rows with the
    same id are cut by the same numbers, a row without an id as if its id were
    empty; other columns are ignored; an empty table gives no rows.
    """
    seed = F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long"), seed.alias("seed"), F.col("text").cast("binary"))
    return rows.mapInArrow(
        _rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    text = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(text.otherwise(F.concat(parts[2], parts[3], parts[1])))
