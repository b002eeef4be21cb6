"""Mixing sources to target weights: how often each document is taken so that each source fills its budget.

The budget, all words of the corpus, is shared among the sources by weight.
A source can give at most ``max_epochs`` times its own words; what it cannot
take up is shared among the others by weight again.  Within a source the
documents are put in a seeded random order with running totals of their
words: whole passes over the source come first, then one more pass is cut
where the running total reaches what is left of the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.shuffled import running_totals, unpacked
from vitalake.session import saved


def source_targets(sources: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """``(source, total, target)`` from ``(source, total)``: one small row per source.

    Sources take the weights in turn, ordered by code point with null last.
    A source is held at its limit when its limit per weight is at most the
    share per weight left for it and the sources with larger ones.
    """
    all_sources = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(all_sources) - 1) % len(weights) + 1
    s = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn)).withColumn(
        "limit", F.col("total") * float(max_epochs))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    s = s.withColumn("share", (F.sum("total").over(whole) - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0)))
                     / F.sum("weight").over(onward))
    s = s.withColumn("full", F.col("limit") <= F.col("share") * F.col("weight"))
    share = F.max(F.when(~F.col("full"), F.col("share"))).over(whole)
    return s.select("source", "total", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", F.col("weight") * share)).alias("target"))


def _shares(docs: DataFrame, size: Column, weights: Sequence[int], max_epochs: int, source: str, seed: int) -> DataFrame:
    """Each input row as ``row``, with its ``amount``, the ``total`` and ``target`` of its source, and its ``times``."""
    placed, sources = running_totals(docs, source, size, seed)
    targets = saved(source_targets(sources, weights, max_epochs))
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = placed.withColumn("stratum", named).join(
        targets.select(named.alias("stratum"), "target"), "stratum")
    passes = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total"))).otherwise(0)
    rest = F.col("target") - passes * F.col("total")
    once_more = (F.col("before") + F.col("amount") / 2 <= rest) & (F.col("before") < rest)
    return rows.withColumn("times", F.least(passes + once_more.cast("int"), F.lit(max_epochs)).cast("int"))


def mixed(docs: DataFrame, size: Column, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3,
          source: str = "source", seed: int = 29) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` (of the source) and ``times``, how often each is taken.

    The last document of a source's cut is taken if at least half of it fits,
    so a source misses its target by half a document at most.  No row is
    dropped: those not taken have ``times`` 0.  A null source is a source of
    its own; a source without words has target 0 and gives nothing.  Repeated
    rows count as documents of their own, and equal inputs give equal mixes.
    Input columns with the names of added ones are replaced.
    """
    rows = _shares(docs, size, weights, max_epochs, source, seed)
    return unpacked(rows, size=F.col("amount"), source_size=F.col("total"), target=F.col("target"), times=F.col("times"))


def repeated(docs: DataFrame, size: Column, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3,
             source: str = "source", seed: int = 29) -> DataFrame:
    """The rows that the mix takes, unchanged and each as often as it is taken."""
    rows = _shares(docs, size, weights, max_epochs, source, seed).where("times > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
