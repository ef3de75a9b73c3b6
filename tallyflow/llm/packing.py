"""Packing documents into training sequences by power-of-two decomposition.

A document of ``n`` tokens is cut into as many full sequences as fit and the
binary digits of the rest: 5,000 tokens with sequences of 4,096 become pieces
of 4,096, 512, 256, 128 and 8. Each piece is a sequence of its own, so nothing
is padded and no sequence holds two documents. Training reads one bucket
(``length``) at a time and fills a batch with equally long sequences.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKEN_BYTES = 4
# Words whose token ids a task remembers, and their longest length; the memory is emptied beyond that.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 1_000_000, 100
# Characters of text whose words are looked up together.
CHARACTERS_AT_ONCE = 200_000
# Special tokens, letters that have another lower case alone than in a word, and
# control characters that Python takes for white space and the tokenizer does not.
WHOLE = ("<|", "\u0130", "\u03a3", "\x1c", "\x1d", "\x1e", "\x1f")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    full, rest = divmod(tokens, longest)
    bits = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return [longest] * full + bits


class WordTokens(dict):
    """Token ids of each word of a text as little-endian 32-bit integers.

    The tokenizer ignores case, drops white space and never merges across it
    or between letters and signs, so each distinct word is tokenized once while
    it is remembered. New words are tokenized together, with a special token
    between them.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark_id, mark = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.mark = mark.content

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        plain = [unicodedata.is_normalized("NFC", text) and not any(part in text for part in WHOLE) for text in texts]
        words = [text.lower().split() if by_word else [] for text, by_word in zip(texts, plain, strict=True)]
        new = self._unknown(chain.from_iterable(words))
        # A sign after letters is tokenized apart from them.
        signed = {word for word in new if word[:-1].isalpha() and not word[-1].isalpha()}
        parts = (new - signed) | self._unknown(part for word in signed for part in (word[:-1], word[-1]))
        self.update(zip(parts, self._tokenize_words(parts), strict=True))
        self.update((word, self[word[:-1]] + self[word[-1]]) for word in signed)
        for text, by_word, found in zip(texts, plain, words, strict=True):
            yield b"".join(map(self.__getitem__, found)) if by_word else self._tokenize(text).tobytes()
        for word in signed | parts:
            if len(word) > LONGEST_REMEMBERED:
                del self[word]

    def _unknown(self, words: Iterable[str]) -> set[str]:
        return set(filterfalse(self.__contains__, words))

    def _tokenize(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _tokenize_words(self, words: set[str]) -> list[bytes]:
        if not words:
            return []
        ids = self._tokenize(self.mark.join(words))
        marks = np.flatnonzero(ids == self.mark_id) * TOKEN_BYTES
        found = ids.tobytes()
        begins, ends = [0, *(marks + TOKEN_BYTES).tolist()], [*marks.tolist(), len(found)]
        return [found[begin:end] for begin, end in zip(begins, ends, strict=True)]


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    """What one task has tokenized serves the next task of the same worker."""
    return WordTokens(vocabulary)


def _bounded(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of the rows, some rows at a time."""
    ids, texts, characters = [], [], 0
    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        characters += len(texts[-1])
        if characters > CHARACTERS_AT_ONCE:
            yield ids, texts
            ids, texts, characters = [], [], 0
    if ids:
        yield ids, texts


def _cut(doc_ids: list[int | None], texts: list[str], words: WordTokens, longest: int, end_id: int) -> Iterator[tuple]:
    end = end_id.to_bytes(TOKEN_BYTES, "little")
    for doc_id, found in zip(doc_ids, words.encode(texts), strict=True):
        ids = found + end
        total, start = len(ids) // TOKEN_BYTES, 0
        for length in piece_lengths(total, longest):
            yield doc_id, start, length, ids[start * TOKEN_BYTES:(start + length) * TOKEN_BYTES], total
            start += length


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    longest: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """One row per piece of each document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and
    ``offset`` (always 0: a sequence is one piece).

    ``longest`` must be a power of two. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.

    A null or empty text gives one piece holding ``end_id`` alone; a null
    ``doc_id`` stays null; repeated rows are packed each time they occur; other
    columns are ignored; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        # A vocabulary file has a fixed size, whatever the corpus.
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(vocabulary.value)
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        for batch in batches:
            for doc_ids, texts in _bounded(batch):
                columns = list(zip(*_cut(doc_ids, texts, words, longest, end_id), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
                )

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
    return pieces.withColumns({
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    })


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces to one folder per length, ready to be read bucket by bucket."""
    pieces.write.partitionBy("length").parquet(path)
