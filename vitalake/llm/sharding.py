"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

The rows of each source are put in a seeded random order and given their
fractional rank in it, ``(rank - 1/2) / rows of the source``.  Sorted by that
fraction, every stretch of the corpus holds each source in its overall
proportion, so cutting the sorted rows into equal runs gives shards that
match the mixture and differ by at most one row.  Neither a source nor the
corpus is sorted in one task: the fraction's range is cut into buckets whose
sizes follow from the row counts of the sources alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.shuffled import bucket_count, running_totals, unpacked
from vitalake.session import saved


def _ranks_below(bucket: Column, rows: Column, buckets: int) -> Column:
    """How many ranks r of a source satisfy (2r - 1) / 2rows < bucket / buckets, in whole numbers."""
    return F.when(bucket == 0, F.lit(0)).otherwise(
        F.floor((F.floor((2 * rows * bucket - 1) / buckets) + 1) / 2)).cast("long")


def interleaved_shards(docs: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """The documents with ``shard`` (0 to ``shards - 1``) and ``slot``, the gapless position in the shard from 0.

    Every row gets a place, repeated rows and null or empty texts included; a
    null source is a source of its own.  The same rows and seed give the same
    shards whatever the partitioning.  Input columns named ``shard`` or
    ``slot`` are replaced.  An empty table gives an empty result.
    """
    ranked, sources = running_totals(docs, source, F.lit(1), seed)
    sources = saved(sources)
    count = sources.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    buckets = bucket_count(count)
    rank = F.col("before") + 1
    ranked = ranked.withColumn("stretch", F.expr(f"((2 * before + 1) * {buckets}L) div (2 * total)"))
    each_rank = F.transform(F.sequence(F.lit(1).cast("long"), F.greatest("total", F.lit(1))), lambda r: F.struct(
        F.floor((2 * r - 1) * buckets / (2 * F.col("total"))).cast("long").alias("stretch"), F.lit(1).cast("long").alias("rows")))
    each_bucket = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")), lambda b: F.struct(
        b.alias("stretch"),
        (_ranks_below(b + 1, F.col("total"), buckets) - _ranks_below(b, F.col("total"), buckets)).alias("rows")))
    held = sources.select(F.inline(F.when(F.col("total") < buckets, each_rank).otherwise(each_bucket))).groupBy(
        "stretch").agg(F.sum("rows").alias("rows"))
    ahead = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(held.select("stretch", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("stretch").orderBy((2 * rank - 1) / (2 * F.col("total")), "source", "spot")
    placed = ranked.join(offsets, "stretch").withColumn("at", F.col("offset") + F.row_number().over(inside) - 1)
    placed = placed.withColumn("shard", F.expr(f"(at * {shards}L) div {max(count, 1)}L"))
    first = F.expr(f"(shard * {count}L + {shards - 1}L) div {shards}L")
    return unpacked(placed, shard=F.col("shard").cast("int"), slot=(F.col("at") - first).cast("long"))
