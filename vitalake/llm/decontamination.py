"""Benchmark items found in documents by SimHash windows and an exact check.

Every item is cut into windows of about half its size at every offset, every
document into windows of the same sizes side by side.  A copy of an item,
wherever it starts in a document, holds at least one whole document window,
even when a ninth of it is missing at either end.  A window's SimHash is the
bitwise majority of the hashes of its words.  Fingerprints are cut into one
block more than the bits they may differ in, so two within that radius agree
on a whole block and meet in an equi-join.  Where they meet, the item is
compared by weighted shingles with every run of its own length that holds the
document window, so words inserted, deleted or moved on either side do not
matter; only this exact similarity decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.quality_rules import let
from vitalake.llm.words import fold, words
from vitalake.session import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 3
#: Window sizes in words: an item takes the largest of which two fit in seven ninths of it.
WIDTHS = (15, 7, 5, 3, 1)
#: Index entries that may be sent to every executor, about 100 MB; a larger index is joined by a shuffle.
BROADCAST_ENTRIES = 2_000_000

#: Of a fingerprint, four for each of fifteen counters.
BITS = 60
LOW_BITS = 0x111111111111111
HIGH_BITS = 0x888888888888888


def width_for(length: Column) -> Column:
    """The window size of an item of so many words."""
    return reduce(lambda rest, w: F.when(7 * length + 9 >= 18 * w, F.lit(w)).otherwise(rest), sorted(WIDTHS)[1:], F.lit(1))


def simhash(hashes: Column, width: Column) -> Column:
    """The bits set in most of the `width` (at most 15, odd) hashes of an array.

    Fifteen counters of four bits are added at once in each of four numbers;
    the start value makes a counter's high bit tell the majority.
    """
    start = (7 - F.floor(width / 2)) * F.lit(LOW_BITS)

    def majority(shift: int) -> Column:
        votes = F.aggregate(hashes, start, lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(LOW_BITS)))
        return F.shiftrightunsigned(votes.bitwiseAND(F.lit(HIGH_BITS)), 3 - shift)

    return majority(0).bitwiseOR(majority(1)).bitwiseOR(majority(2)).bitwiseOR(majority(3))


def _windows(rows: DataFrame, widths: dict[int, int]) -> DataFrame:
    """``width``, ``at`` and ``fingerprint`` of whole windows of the array ``hashes``, beside the other columns.

    `widths` gives the step from one window to the next for each size.
    """
    def cut(width: int, step: int) -> Column:
        last = F.size("hashes") - width
        starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(
            F.lit(width).alias("width"), at.alias("at"), F.slice("hashes", at + 1, width).alias("part")))

    rest = [c for c in rows.columns if c != "hashes"]
    return rows.select(*rest, F.inline(F.concat(*(cut(w, step) for w, step in widths.items())))).select(
        *rest, "width", "at", simhash(F.col("part"), F.col("width")).alias("fingerprint"))


def _blocks(windows: DataFrame, radius: int) -> DataFrame:
    """One row for each of the ``radius + 1`` blocks of every fingerprint; the key holds the block's bits, its place and the width."""
    size = -(-BITS // (radius + 1))
    cut = F.array(*((F.shiftrightunsigned("fingerprint", i * size).bitwiseAND(F.lit((1 << size) - 1)) * (radius + 1) + i) * 16
                    + F.col("width") for i in range(radius + 1)))
    return windows.withColumn("block", F.explode(cut))


def _shingles(run: Column, size: Column) -> Column:
    """Hashes of the runs of so many words, by their first word, each with its letters, up to 63, as low bits."""
    last = F.size(run) - size + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: let(F.slice(run, i, size), lambda part: F.xxhash64(part).bitwiseAND(
        F.lit(-64)).bitwiseOR(F.least(F.char_length(F.array_join(part, "")), F.lit(63)).cast("long"))))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s.bitwiseAND(F.lit(63).cast("long")))


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """``(document, <key>, <item>, start, similarity)`` for every benchmark item that a document holds.

    ``document`` is a hash of the key and the text, which tells rows with the
    same key apart.  The similarity is the letters in shared five-word
    shingles (all words, if fewer) over those in all, for the most similar run
    of the item's length; ASCII case is ignored.  ``start`` is the word where
    this run begins, below 0 if the document begins inside the item.  Null and empty texts and items hold nothing and are
    never found; repeated rows and items give the same result once.
    """
    targets = saved(items.select(F.col(item).alias("item"), words(fold(F.col(item_text))).alias("words")).where(
        F.size("words") > 0).distinct().withColumn("width", width_for(F.size("words"))))
    widths = [r[0] for r in targets.select("width").distinct().collect()]
    source = docs.select(F.xxhash64(key, text).alias("document"), F.col(key).alias("key"), F.col(text).alias("text"))
    if not widths:
        return source.limit(0).select("document", F.col("key").alias(key), F.lit(None).cast(items.schema[item].dataType).alias(item),
                                      F.lit(0).alias("start"), F.lit(0.0).alias("similarity"))
    hashed = let(F.col("words"), lambda found: F.transform(found, lambda w: F.xxhash64(w))).alias("hashes")
    index = saved(_blocks(_windows(targets.select("item", F.col("width").alias("own"), hashed), dict.fromkeys(widths, 1)).where(
        "width = own"), radius).select("item", "block", F.col("fingerprint").alias("wanted")))
    if index.count() <= BROADCAST_ENTRIES:
        index = F.broadcast(index)
    windows = _blocks(_windows(source.select("document", words(fold(F.col("text"))).alias("words")).select("document", hashed),
                               {w: w for w in widths}), radius)
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= radius
    places = saved(windows.join(index, (windows["block"] == index["block"]) & near).groupBy("document", "item").agg(
        F.collect_set("at").alias("at")))
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    wanted = targets.select("item", "width", F.size("words").alias("length"), size.alias("size"),
                            F.array_distinct(_shingles(F.col("words"), size)).alias("wanted")).withColumn("weight", _weight(F.col("wanted")))
    by_document = places.join(wanted, "item").groupBy("document").agg(
        F.collect_list(F.struct("item", "at", "width", "length", "size", "wanted", "weight")).alias("places"))

    def best_run(p: Column, found: Column, first: Column) -> Column:
        before = p["length"] - p["width"]

        def best(there: Column) -> Column:
            def run(start: Column, length: Column) -> Column:
                return F.slice(there, F.greatest(start - first, F.lit(0)) + 1, F.greatest(length - p["size"] + 1 + F.least(start, F.lit(0)), F.lit(0)))

            def similar(start: Column) -> Column:
                return let(run(start, p["length"]), lambda held: F.struct(
                    (_weight(F.array_intersect(held, p["wanted"])) / _weight(F.array_union(held, p["wanted"]))).alias("similarity"),
                    (-start).alias("before")))

            # No run around a match can be similar enough if all of them together hold too little of the item.
            near = F.filter(p["at"], lambda at: _weight(F.array_intersect(run(at - before, p["length"] + before), p["wanted"])) / p["weight"] >= similarity)
            return F.array_max(F.transform(F.array_distinct(F.flatten(F.transform(near, lambda at: F.sequence(at - before, at)))), similar))

        around = F.slice(found, first + 1, F.array_max(p["at"]) + p["length"] - first)
        return let(let(around, lambda words: _shingles(words, p["size"])), best)

    def compared(found: Column) -> Column:
        return F.transform("places", lambda p: let(let(F.greatest(F.array_min(p["at"]) + p["width"] - p["length"], F.lit(0)), lambda first: best_run(p, found, first)), lambda best: F.struct(
            p["item"].alias("item"), (-best["before"]).alias("start"), best["similarity"].alias("similarity"))))

    found = source.join(by_document, "document").select("document", "key", F.inline(let(words(fold(F.col("text"))), compared))).where(
        F.col("similarity") >= similarity)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return found.groupBy("document", "key", "item").agg(best).select(
        "document", F.col("key").alias(key), F.col("item").alias(item), "best.start", "best.similarity")
