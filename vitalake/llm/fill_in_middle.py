"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two random places into a prefix, a middle and a suffix, and
the middle is moved to the end, behind marks that tell the parts.  The places
are chosen in units (characters or words).  A Fenwick tree over blocks of the
text holds how many units begin in each block.  A descent through the tree
finds the block of a cut; only that block is looked through.  A second tree
turns the place into a number of characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import BREAKS, chunked

BLOCK = 4096
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class Starts:
    """How many starts lie before any byte of a text, and where the start of a given number is."""

    def __init__(self, starts: np.ndarray):
        self.starts = starts
        total = np.append(0, np.cumsum(np.add.reduceat(starts, np.arange(0, len(starts), BLOCK), dtype=np.int64)))
        block = np.arange(1, len(total))
        self.tree = [0, *(total[block] - total[block & (block - 1)]).tolist()]

    def before(self, place: int) -> int:
        block = place // BLOCK
        found = int(np.count_nonzero(self.starts[block * BLOCK:place]))
        while block:
            found += self.tree[block]
            block &= block - 1
        return found

    def find(self, number: int) -> int:
        """The byte of the start that has `number` others before it."""
        block, step = 0, 1 << len(self.tree).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step] <= number:
                block += step
                number -= self.tree[block]
            step >>= 1
        return block * BLOCK + int(np.flatnonzero(self.starts[block * BLOCK:(block + 1) * BLOCK])[number])


def _starts(data: np.ndarray, begins: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Where units and characters begin in joined texts, with one more start behind the last text."""
    characters = np.append((data & 0xC0) != 0x80, True)
    if unit == "character":
        return characters, characters
    gap = BREAKS[data]
    units = np.ones(len(data) + 1, bool)
    units[1:-1] = gap[:-1] & ~gap[1:]
    units[begins] = True
    return units, characters


def _rearranged(unit: str, marks: Sequence[str], plain: int, suffix_first: int):
    before_prefix, before_suffix, before_middle = marks = [m.encode() for m in marks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch["draws"].to_pylist()
            for first, texts in chunked(batch["text"].to_pylist()):
                raw = [(t or "").encode("utf-8", "replace") for t in texts]
                data, begins = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
                units, characters = map(Starts, _starts(data, begins, unit))
                rows = []
                for begin, text, draw in zip(begins.tolist(), raw, draws[first:], strict=False):
                    ahead = units.before(begin)
                    n = units.before(begin + len(text)) - ahead
                    if not text or any(m in text for m in marks) or draw[2] % 100 >= plain:
                        rows.append((n, "plain", None, None, text))
                        continue
                    a, b = (units.find(ahead + k) - begin for k in sorted(d % (n + 1) for d in draw[:2]))
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    at = [characters.before(begin + k) for k in (0, a, b)]
                    if draw[3] % 100 < suffix_first:
                        form, parts = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
                    else:
                        form, parts = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
                    rows.append((n, form, at[1] - at[0], at[2] - at[1], b"".join(parts)))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                n, form, prefix, middle, output = (pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))
                yield pa.RecordBatch.from_arrays([batch["key"].slice(first, len(texts)), n, form, prefix, middle, output.cast(pa.string())],
                                                 ["key", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def rearranged(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "character", marks: Sequence[str] = MARKS,
               plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``(<key>, n, form, prefix_chars, middle_chars, output)`` for every row.

    ``n`` counts the text's units: each ``character``, or each ``word`` with
    the white space after it.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain`` for texts left as they are:
    a given share, empty and null ones, and those that hold a mark.  All
    choices follow from the seed and the key, so reruns agree and rows with
    the same key are cut alike; a null key counts as an empty one.
    """
    if unit not in ("character", "word"):
        raise ValueError("a unit is a character or a word")
    if any(m[0] in m[1:] or m[0] != marks[0][0] for m in marks):
        raise ValueError("marks begin with the same character and have it nowhere else")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25)))
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), draws.alias("draws")).mapInArrow(
        _rearranged(unit, marks, 100 - plain_percent, suffix_first_percent),
        f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("key", key)


def restored(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that `rearranged` made an output from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
