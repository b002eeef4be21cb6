"""Groups of spelling variants: rare words that differ from a much more frequent one by a single letter.

Two words one edit apart share their first or their second half, so every
word is compared only with those that share a half with it.  Inside such a
group an index holds, for every place and letter, the set of words with that
letter there, as the bits of one number.  Reading a word letter by letter,
a few operations on these sets keep track of all words that agree so far and
of all that differ by one edit, whatever their number.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import chunked
from vitalake.session import saved

#: Words of a group that are compared in one task; larger groups are dealt into tiles.
GROUP_WORDS = 50_000
#: Words of several groups that one task takes.
TASK_WORDS = 200_000


class PositionIndex:
    """Sets of words by place and letter, each set a number with one bit for each word."""

    def __init__(self, words: Sequence[str]):
        self.at, self.of_length = defaultdict(int), defaultdict(int)
        for k, word in enumerate(words):
            bit = 1 << k
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit
        self.every = (1 << len(words)) - 1

    def near(self, word: str, length: int, half: int) -> int:
        """The words one edit away: those of `length` and one letter more for a word of `length`, else those of `length`.

        With `half`, words that share so many first letters are left out.
        """
        at, same, skipped = self.at.get, self.every, 0
        changed = longer = shorter = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            if len(word) == length:
                changed = changed & here | same & ~here
                longer = (longer | same) & at((i + 1, letter), 0)
            else:
                shorter = shorter & at((i - 1, letter), 0) | same
            same &= here
            if i + 1 == half:
                skipped = same
        found = changed & self.of_length[length] | (longer | same) & self.of_length[length + 1] if len(word) == length else (
            shorter & self.of_length[length])
        return found & ~skipped


def _compared(rows: pa.Table) -> pa.Table:
    """Near words of each asked word within its groups: how many, and the most frequent (of equal ones the first by code point)."""
    groups = defaultdict(list)
    for group, tile, length, half, word, n, asked, listed in zip(*(rows[c].to_pylist() for c in (
            "group", "tile", "length", "half", "word", "n", "asked", "listed")), strict=True):
        groups[group, tile, length, half].append((-n, word, asked, listed))
    found = []
    for (_, _, length, half), members in groups.items():
        if len(members) < 2 or all(len(m[1]) > length for m in members):
            continue
        members.sort()
        listed = [m for m in members if m[3]]
        index = PositionIndex([m[1] for m in listed])
        for _, word, asked, _ in members:
            if asked:
                near = index.near(word, length, half)
                if near:
                    n, best = listed[(near & -near).bit_length() - 1][:2]
                    found.append((word, near.bit_count(), -n, best))
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], ["word", "near", "n", "best"])


def near_words(words: DataFrame, group_words: int) -> DataFrame:
    """``(word, n_near, form, form_n)`` of the words of ``(word, n)`` that have others one edit away.

    ``form`` is the most frequent of those.  Words are distinct, not null and
    at least three letters long.
    """
    size = F.char_length("word")
    # Lengths L and L + 1 are compared in the groups of L: by the first half, and by the rest for words that differ there.
    own = [(length, half, where) for length in (size, size - 1) for half in (F.floor(length / 2),) for where in (
        (F.substring("word", F.lit(1), half), F.lit(0)), (F.substring("word", 1 - length + half + size, length), half))]
    groups = F.array(*(F.struct(F.xxhash64(length, part, skipped > 0).alias("group"), length.cast("int").alias("length"),
                                skipped.cast("int").alias("half")) for length, _, (part, skipped) in own))
    entries = words.select("word", "n", F.inline(groups))
    tiles = F.ceil(F.col("count") / group_words).cast("int")
    large = saved(entries.groupBy("group").count().where(F.col("count") > group_words).select("group", tiles.alias("tiles")))
    each, mine = F.sequence(F.lit(0), F.col("tiles") - 1), F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")

    def tile(number, asked: bool, listed: bool):
        return F.struct(number.cast("int").alias("tile"), F.lit(asked).alias("asked"), F.lit(listed).alias("listed"))

    dealt = F.when(F.col("tiles").isNull(), F.array(tile(F.lit(0), True, True))).otherwise(F.concat(
        F.transform(each, lambda k: tile(mine * F.col("tiles") + k, True, False)),
        F.transform(each, lambda k: tile(k * F.col("tiles") + mine, False, True))))
    compared = entries.join(large, "group", "left").select("group", "length", "half", "word", "n", F.inline(dealt))
    tasks = max(64, 4 * words.count() // TASK_WORDS)
    found = compared.groupBy(F.pmod(F.xxhash64("group", "tile"), F.lit(tasks)).alias("task")).applyInArrow(
        _compared, "word string, near long, n long, best string")
    best = F.min(F.struct((-F.col("n")).alias("n"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", F.col("top.best").alias("form"), (-F.col("top.n")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)`` without cycles: each round follows twice as many steps as the one before."""
    reached = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = saved(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if followed.where("next is not null").isEmpty():
            return reached
        reached = followed.select("word", "root")


def _counted(least_length: int):
    letters = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunked(batch["text"].to_pylist()):
                # Bytes have only A-Z put in lower case.
                found = [Counter(letters.findall((t or "").encode("utf-8", "replace").lower().decode())) for t in texts]
                rows = np.repeat(np.arange(at, at + len(texts)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows)), pa.array([w for f in found for w in f], pa.string()),
                                                  pa.array([n for f in found for n in f.values()], pa.int64())], ["key", "word", "n"])
    return run


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 6) -> DataFrame:
    """``(<key>, word, n)``: the different runs of letters in each text and how often it has them, A-Z in lower case.

    Letters are a-z and those of Latin-1 (with the signs among them); runs
    shorter than `least_length` are left out.  Null texts have none.  Repeated
    rows and keys are counted one by one.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _counted(least_length), f"key {kind}, word string, n long").withColumnRenamed("key", key)


def spelling_variants(runs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5,
                      group_words: int = GROUP_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word that is long and frequent enough.

    `runs` says with ``word`` and ``n`` how often words are used, in any number
    of rows; null words are left out.  Words count if they have at least
    `least_length` letters and `least_count` uses.  ``form`` is the most frequent word one
    letter away, if at least `ratio` times as frequent as the word itself;
    ``root`` the word that such steps end at.  Other columns are not read.
    """
    if least_length < 3:
        raise ValueError("words need at least three letters to share a half with others")
    words = saved(runs.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    near = saved(near_words(words, group_words))
    much = F.col("form_n") >= ratio * F.col("n")
    rows = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("form")).alias("form"), F.when(much, F.col("form_n")).alias("form_n")))
    return rows.join(last_forms(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
