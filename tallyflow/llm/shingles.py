"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
# Longest stretch of a text hashed at once, unless one word is longer; stretches end between words.
STRETCH = 1 << 18

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
NEXT_WHITE = re.compile(rb"[\t-\r ]")
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    powers = np.full(STRETCH + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS = _powers(int(MULTIPLIER))
INVERSE_POWERS = _powers(pow(int(MULTIPLIER), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _stretches(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > STRETCH:
        end = max(text.rfind(white, at, at + STRETCH) for white in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
        if end <= at:
            white = NEXT_WHITE.search(text, at + STRETCH)
            end = white.start() if white else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _hashed_long(word: bytes) -> np.ndarray:
    """The hash of one word of any length, added up piece by piece."""
    total, factor = 0, 1
    for at in range(0, len(word), STRETCH):
        letters = np.frombuffer(word[at:at + STRETCH], np.uint8)
        total += factor * int((BYTE_VALUES[letters] * POWERS[:len(letters)]).sum())
        factor = factor * int(POWERS[STRETCH]) % (1 << 64)
    return mixed(np.array([total % (1 << 64)], np.uint64))


def _hashed(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of a stretch, and where the words begin."""
    if len(part) > STRETCH:
        word = part.lstrip()
        return _hashed_long(word), np.array([len(part) - len(word)])
    letters = np.frombuffer(part, np.uint8)
    edges = np.flatnonzero(np.diff(~WHITE[letters], prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[letters] * POWERS[:len(letters)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * INVERSE_POWERS[begins]), begins


def _lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word between ASCII white space, with A to Z in lower case."""
    return np.concatenate([_hashed(part)[0] for part in _stretches(_lowered(text))])


def word_hashes_of_all(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``word_hashes`` of many texts, several texts at a time.

    Each result holds the hashes of the next texts in a row and the number of
    words of each of these texts.
    """
    waiting: list[bytes] = []
    size = 0

    def emit() -> tuple[np.ndarray, np.ndarray]:
        hashes, begins = _hashed(b" ".join(waiting))
        ends = np.cumsum([len(text) + 1 for text in waiting])
        return hashes, np.diff(np.searchsorted(begins, ends), prepend=0)

    for text in map(_lowered, texts):
        if waiting and size + len(text) + 1 > STRETCH:
            yield emit()
            waiting, size = [], 0
        if len(text) >= STRETCH:
            hashes = np.concatenate([_hashed(part)[0] for part in _stretches(text)])
            yield hashes, np.array([len(hashes)])
        else:
            waiting.append(text)
            size += len(text) + 1
    if waiting:
        yield emit()


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words in text order; a shorter text is one run, an empty text none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = (total + words[i:i + count]) * MULTIPLIER
    return mixed(total)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_hashes(text))
