"""Quality rules applied as a short-circuit cascade: the cheapest rejections come first.

Each rule is an expression over the whole text that is true where the text
fails.  A document is kept if it fails none, so the order of the rules never
changes a verdict, only the time it takes: a rule is evaluated only on texts
that passed those before it.  Time and share of rejections of each rule are
measured on a few hundred documents, and the rules run by rejections per
second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import WHITE_SPACE, words
from vitalake.session import saved

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 500
#: Longer texts are left out of the sample that the order is measured on, so that its size is bounded.
SAMPLE_TEXT = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of `window` words found twice or more in the text, the first time included.

    `window` is a power of two: hashes of runs are built from those of runs half as long.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(runs: Column) -> Column:
        in_order = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return let(in_order, lambda s: let(F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(
            F.get(s, i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False))),
            lambda x: x["at"])), covered))

    def doubled(runs: Column, length: int) -> Column:
        """From hashes of runs of `length` words, those of whole windows."""
        if length == window:
            whole = F.slice(runs, F.lit(1), F.size(runs) - (window - 1))
            return let(whole, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(repeats(r)))
        return let(F.transform(runs, lambda run, i: F.xxhash64(run, F.get(runs, i + length))),
                   lambda longer: doubled(longer, 2 * length))

    hashed = F.transform(found, lambda w: F.xxhash64(w))
    return F.when(F.size(found) < window, 0).otherwise(let(hashed, lambda h: doubled(h, 1)))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with whole-text counts; a null text counts as an empty one, with every count 0.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and
    ``n_repeat_words``.
    """
    of_words = let(words(F.col(text)), lambda found: F.struct(
        F.size(found).alias("n"), F.char_length(F.array_join(found, "")).alias("chars"), repeated_words(found).alias("repeated")))
    of_lines = let(lines_with_words(F.col(text)), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return docs.withColumn("__words", of_words).withColumns({
        "n_words": F.col("__words.n").cast("long"),
        "word_chars": F.col("__words.chars").cast("long"),
        "n_symbols": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": of_lines.cast("long"),
        "n_repeat_words": F.col("__words.repeated").cast("long"),
    }).drop("__words")


def _left_of(text: Column, removed: str) -> Column:
    """Characters left when every run of the given ones is removed."""
    return F.char_length(F.regexp_replace(text, removed, ""))


def _repeated_lines(text: Column) -> Column:
    return let(lines_with_words(text), lambda lines: F.size(F.array_distinct(lines)) < 0.5 * F.size(lines))


#: Name of each rule and the expression that is true where a text fails it.
RULES: dict[str, Callable[[Column], Column]] = {
    "full of capitals": lambda text: _left_of(text, r"[^\p{Lu}]+") > 0.3 * F.char_length(text),
    "full of symbols": lambda text: F.regexp_count(text, F.lit(SYMBOLS)) > 0.05 * F.char_length(text),
    "few letters": lambda text: _left_of(text, r"[^\p{L}]+") < 0.5 * F.char_length(text),
    "repeated lines": _repeated_lines,
}


def by_rejections_per_second(docs: DataFrame, text: str, rules: Mapping[str, Callable[[Column], Column]],
                             rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, the one that rejects most of the sample per second of its time first."""
    short = docs.select(F.col(text).alias("text")).where(F.char_length("text") <= SAMPLE_TEXT).take(rows)
    if not short:
        return list(rules)
    sample = saved(docs.sparkSession.createDataFrame(short, "text string").coalesce(1))

    def gain(name: str) -> float:
        measure = sample.agg(F.count_if(rules[name](F.col("text"))))
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = measure.first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected / min(seconds)

    return sorted(rules, key=gain, reverse=True)


def judged(docs: DataFrame, text: str = "text", rules: Mapping[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """The documents with ``kept``, true where the text fails none of the rules.

    Null and empty texts fail no rule.  Every row gets a verdict; an input
    column named ``kept`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    verdict = F
    for name in by_rejections_per_second(docs, text, rules):
        verdict = verdict.when(rules[name](whole), False)
    return docs.withColumn("kept", F.lit(True) if verdict is F else verdict.otherwise(True))
