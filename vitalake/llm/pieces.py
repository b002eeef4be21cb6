"""Texts cut into pieces that a byte-level BPE tokenizer encodes on their own, with values kept by piece.

Such a tokenizer first splits a text into runs of letters, digits, symbols or
white space, each with the one blank before it, and never joins two runs.
Where a run surely ends shows in the characters on both sides of the place,
so whole chunks of text are cut with numpy.  A piece is then looked up, and
only one that a worker has not met lately is worked on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

#: Memory for the pieces a worker has used lately; as much again may hold older ones.
KEPT_BYTES = 96 << 20
#: About what Python needs for a piece beside its characters and its value.
PIECE_OVERHEAD = 200

#: Kinds of characters: SOLID are characters beyond ASCII that are certainly not white space, OTHER tell nothing.
LETTER, DIGIT, SYMBOL, QUOTE, BLANK, SPACE, SOLID, OTHER = range(8)
KINDS = np.array([LETTER if chr(i).isalpha() else DIGIT if chr(i).isdigit() else QUOTE if chr(i) == "'" else BLANK if chr(i) == " "
                  else SPACE if 9 <= i <= 13 else SYMBOL if 32 < i < 127 else OTHER for i in range(128)] + [OTHER] * 128, np.uint8)
#: Whether a run ends between a character of the first kind and one of the second.
ENDS = np.zeros((8, 8), bool)
ENDS[LETTER, [DIGIT, SYMBOL, QUOTE, BLANK, SPACE]] = True
ENDS[DIGIT, [LETTER, SYMBOL, QUOTE, BLANK, SPACE]] = True
ENDS[SYMBOL, [LETTER, DIGIT, BLANK, SPACE]] = True
ENDS[SPACE, [LETTER, DIGIT, SYMBOL, QUOTE, SOLID]] = True
ENDS[[QUOTE, SOLID], BLANK] = ENDS[[QUOTE, SOLID], SPACE] = True

#: A piece that is a single run of letters, and the character that a tokenizer's vocabulary has for each byte.
PLAIN = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
HIDDEN = [i for i in range(256) if i <= 32 or 127 <= i <= 160 or i == 173]
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(HIDDEN)}


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte of a text; all bytes of a character have that of the character."""
    kind = KINDS[data]
    latin = np.flatnonzero(data == 0xC3)
    times_or_divided = np.isin(data[latin + 1], (0x97, 0xB7))
    kind[latin] = kind[latin + 1] = np.where(times_or_divided, SOLID, LETTER)
    # The white space beyond ASCII begins with the bytes C2, E1, E2 or E3.
    for low, high, size in ((0xC4, 0xDF, 2), (0xE0, 0xE0, 3), (0xE4, 0xEF, 3), (0xF0, 0xF4, 4)):
        begin = np.flatnonzero((data >= low) & (data <= high))
        for k in range(size):
            kind[begin + k] = SOLID
    return kind


def cut(texts: Sequence[str | None], specials: Sequence[bytes] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, and where each text's pieces begin (with one more entry at the end).

    One of the `specials`, strings that the tokenizer takes as one token, is
    never cut and always ends its piece.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    begins = np.cumsum([0, *map(len, raw)])
    kind = _kinds(data)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ENDS.ravel()[kind[:-1] * np.uint8(8) + kind[1:]]
    starts[begins] = True
    # Of several spaces the last one is split off only if text follows, so they stay together with that text.
    starts[1:-1] &= (kind[:-1] != SPACE) | starts[:-2]
    starts[begins] = True
    for special in specials:
        for begin, own in zip(begins.tolist(), raw, strict=False):
            at = own.find(special)
            while at >= 0:
                starts[begin + at + 1:begin + at + len(special)] = False
                at += len(special)
                starts[begin + at] = True
                at = own.find(special, at)
    starts = np.flatnonzero(starts[:-1])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(starts, begins)


def spelt(run: str) -> str:
    """A run as the vocabulary spells it, with one character for each byte."""
    return run.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class Pieces:
    """A value of bytes for each piece, by the content of a tokenizer's file.

    Broadcast to the workers, it stays with each of them from task to task,
    and with it what it has found.
    """

    def __init__(self, tokenizer: str):
        self.content = tokenizer
        specials = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        if any(re.search(r"\s", s) for s in specials):
            raise ValueError("a special token with white space inside would be cut")
        self.specials = [s.encode() for s in specials]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("tokenizer", "recent", "older", "held")}

    def start(self) -> None:
        """Load the tokenizer, in the worker that uses it first."""
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(self.content)
        self.recent, self.older, self.held = {}, {}, 0

    def value(self, piece: str) -> bytes:
        raise NotImplementedError

    def values(self, pieces: list[bytes]) -> list[bytes]:
        if not hasattr(self, "recent"):
            self.start()
        if self.held > KEPT_BYTES:
            self.recent, self.older, self.held = {}, self.recent, 0
        found = []
        for piece in pieces:
            value = self.recent.get(piece)
            if value is None:
                value = self.older.get(piece)
                if value is None:
                    value = self.value(piece.decode())
                self.recent[piece] = value
                self.held += len(piece) + len(value) + PIECE_OVERHEAD
            found.append(value)
        return found

    def __call__(self, texts: Sequence[str | None], last: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """The joined values of all texts' pieces, each text followed by `last`, and where each text's begin."""
        pieces, first = cut(texts, self.specials)
        found, order = [*self.values(pieces.dictionary.to_pylist()), last], pieces.indices.to_numpy()
        if last:
            order, first = np.insert(order, first[1:], len(found) - 1), first + np.arange(len(first))
        joined = pa.array(found, pa.large_binary()).take(pa.array(order))
        _, ends, data = joined.buffers()
        return np.frombuffer(data or b"", np.uint8), np.frombuffer(ends, np.int64)[first]


class PieceIds(Pieces):
    """The token ids of pieces, in little-endian numbers of the given type."""

    def __init__(self, tokenizer: str, id_type: str):
        super().__init__(tokenizer)
        self.id_type = id_type

    def value(self, piece: str) -> bytes:
        if PLAIN.fullmatch(piece):
            ids = [t.id for t in self.tokenizer.model.tokenize(spelt(piece))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, self.id_type).tobytes()
