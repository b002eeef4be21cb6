"""Exact token counts of every prefix of every text, so that questions of length need no second encoding.

Byte-pair encoding has a useful property: the encoding of a run is the only
way to write it as tokens of which every two neighbours stay as they are when
encoded together.  The last token of each prefix therefore follows from those
of shorter prefixes, and one pass over a run counts the tokens of all its
prefixes.  Counts of whole texts are sums over their runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.pieces import PLAIN, Pieces, cut, spelt
from vitalake.llm.words import chunked

#: White space as tokenizers know it.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Endings after an apostrophe that are one run, though their first two characters alone are two.
LONG_ENDINGS = ("'re", "'ve", "'ll")
#: Pairs of neighbours, and beginnings of words with their last token, that a worker remembers at most.
REMEMBERED = 300_000
#: Longest beginning that is remembered.
SHARED_LENGTH = 12


class PrefixCounts(Pieces):
    """How many tokens the first 1, 2, ... characters of a piece have, as 32-bit numbers."""

    def start(self) -> None:
        super().start()
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.endings = {token[k:] for token in self.vocabulary for k in range(len(token))}
        self.stable: dict[tuple[str, str], bool] = {}
        self.begun: dict[str, str] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in super().__getstate__().items() if k not in ("vocabulary", "endings", "stable", "begun")}

    def stays(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are encoded as these two."""
        known = self.stable.get((left, right))
        if known is None:
            if len(self.stable) > REMEMBERED:
                self.stable.clear()
            known = self.stable[left, right] = [t.value for t in self.tokenizer.model.tokenize(left + right)] == [left, right]
        return known

    def ending(self, text: str, end: int, last: list[str]) -> str:
        """The last token of the first `end` characters, by those of shorter beginnings."""
        for begin in range(end - 1, -1, -1):
            token = text[begin:end]
            if token in self.vocabulary:
                if not begin or self.stays(last[begin], token):
                    return token
            elif token not in self.endings:
                break
        raise ValueError("a byte of the text has no token")

    def run(self, text: str) -> list[int]:
        """Counts for a single run, one for each character; `text` has one character for every byte."""
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            if end <= SHARED_LENGTH:
                token = self.begun.get(text[:end])
                if token is None:
                    token = self.begun[text[:end]] = self.ending(text, end, last)
            else:
                token = self.ending(text, end, last)
            counts.append(counts[end - len(token)] + 1)
            last.append(token)
        return counts[1:]

    def counts(self, text: str) -> list[int]:
        """Counts for every prefix of a text, each taken as a text of its own."""
        for special in self.specials:
            before, found, after = text.partition(special.decode())
            if found:
                own = self.counts(before + found[:-1])
                total = (own[len(before) - 1] if before else 0) + 1
                return [*own, total, *(total + c for c in self.counts(after))]
        found, total = [], 0
        for mapped, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            own, counts = text[begin:end], self.run(mapped)
            if len(own) < len(mapped):
                counts = [counts[k - 1] for k in np.cumsum([len(c.encode()) for c in own]).tolist()]
            if own in LONG_ENDINGS:
                counts[1] = 2
            found += [total + c for c in counts]
            total += counts[-1]
        # A prefix that ends in white space has all of that space in one run, whatever follows in the text.
        for space in SPACES.finditer(text):
            if len(space[0]) > 1:
                before = found[space.start() - 1] if space.start() else 0
                found[space.start():space.end()] = [before + c for c in self.space(space[0])]
        return found

    def space(self, text: str) -> list[int]:
        (mapped, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        counts = self.run(mapped)
        return [counts[k - 1] for k in np.cumsum([len(c.encode()) for c in text]).tolist()]

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all texts' prefixes, and where each text's begin."""
        pieces, first = cut(texts, self.specials)
        found, order = self.values(pieces.dictionary.to_pylist()), pieces.indices.to_numpy()
        inside = np.frombuffer(pa.array(found, pa.large_binary()).take(pieces.indices).buffers()[2] or b"", np.int32)
        ends = np.cumsum(np.array([len(v) // 4 for v in found], np.int64)[order])
        before = np.cumsum(np.append(0, inside[ends - 1]))
        begins = np.append(0, ends)
        of_text = np.repeat(before[first[:-1]], np.diff(first))
        return inside + np.repeat(before[:-1] - of_text, np.diff(begins)).astype(np.int32), begins[first]

    def value(self, piece: str) -> bytes:
        if len(self.begun) > REMEMBERED:
            self.begun.clear()
        counts = self.run(piece.replace(" ", spelt(" "))) if piece.isascii() and PLAIN.fullmatch(piece) else self.counts(piece)
        return np.array(counts, np.int32).tobytes()


def _counted(kept):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunked(batch["text"].to_pylist()):
                counts, begins = kept.value(texts)
                yield pa.RecordBatch.from_arrays([batch["key"].slice(at, len(texts)), pa.ListArray.from_arrays(
                    pa.array(begins.astype(np.int32)), pa.array(counts))], ["key", "counts"])
    return run


def prefix_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, counts)`` for every row: entry k of ``counts`` is the exact token count of the first k characters.

    `tokenizer` is the content of a byte-level BPE tokenizer's file.  Every
    prefix counts as a text of its own, without added tokens; special strings
    inside it are the tokens they stand for.  Null and empty texts have no
    entries.  Repeated rows and keys are counted one by one; other columns
    are left out.
    """
    kept = docs.sparkSession.sparkContext.broadcast(PrefixCounts(tokenizer))
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _counted(kept), f"key {kind}, counts array<int>").withColumnRenamed("key", key)


def token_count(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0))


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most `budget` tokens.

    One more character can lower the count, so the last fitting prefix is sought.
    """
    over = F.array_position(F.transform(F.reverse(counts), lambda c: c <= budget), True)
    return F.when(token_count(counts) <= budget, F.size(counts)).when(over > 0, F.size(counts) + 1 - over).otherwise(0)
