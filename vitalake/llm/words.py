"""Words of whole texts, as numpy hashes inside tasks or as Spark arrays.

A word is a run of characters other than the six ASCII white-space characters
(space and 0x09-0x0D); ASCII capitals count as lower case where the caller
asks for folded words.  Both forms read whole texts, null as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

#: Text handed to numpy at once; about forty times as much memory is in use meanwhile.
CHUNK_BYTES = 4 << 20

BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in WHITE_SPACE]] = True
#: Every ASCII character but letters, digits and the apostrophe ends a word as well.
PUNCTUATION_BREAKS = np.array([i < 128 and not (chr(i).isalnum() or chr(i) == "'") for i in range(256)])

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: list[str | None], breaks: np.ndarray = BREAKS, stem: int = 0) -> tuple[np.ndarray, ...]:
    """64-bit hashes of the folded words of all texts in order, and where each text's words begin.

    The second array has one more entry than there are texts: the words of
    text ``i`` are ``hashes[first[i]:first[i + 1]]``.  With `stem`, a third
    array has the hashes of the words' first characters, so many of them.
    """
    raw = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    gap = breaks[data]
    turns = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = turns[::2], turns[1::2]
    power, inverse = _powers_to(len(data))
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])

    def hashed(to: np.ndarray) -> np.ndarray:
        return mix((total[to - 1] - total[start - 1]) * inverse[start] + (to - start).astype(np.uint64))

    found = hashed(end), np.searchsorted(start, begins)
    if not stem:
        return found
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * stem)
    return *found, mix(hashed(np.minimum(characters[np.searchsorted(characters, start) + stem], end)) + np.uint64(1))


def chunked(texts: Iterable[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """``(position of the first, texts)`` in runs of about ``size`` characters, so memory stays bounded."""
    run, held, at = [], 0, 0
    for i, text in enumerate(texts):
        if run and held + len(text or "") > size:
            yield at, run
            run, held, at = [], 0, i
        run.append(text)
        held += len(text or "")
    if run:
        yield at, run


def fold(text: Column) -> Column:
    """The text with ASCII capitals in lower case and every other character as it is."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, capitals, capitals.lower()))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null and for white space alone."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")
