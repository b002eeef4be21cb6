"""Running totals over the rows of each source in a seeded random order, without sorting a source in one task.

The order is that of a hash of the whole row.  Its range is cut into buckets
of about equal size; totals before a bucket come from one small row per
source and bucket, totals inside it from a window, so a source with a third
of all rows is spread over as many tasks as its rows fill buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import saved

ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 64


def bucket_count(rows: int) -> int:
    return max(LEAST_BUCKETS, rows // ROWS_PER_BUCKET)


def packed(docs: DataFrame, **own: Column) -> DataFrame:
    """The input row as one column ``row`` beside columns of our own, so that no names can clash."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *(c.alias(k) for k, c in own.items()))


def unpacked(rows: DataFrame, **added: Column) -> DataFrame:
    """The input columns again, with `added` ones; an input column with the name of an added one is replaced."""
    names = [n for n in rows.schema["row"].dataType.names if n.lower() not in {a.lower() for a in added}]
    return rows.select(*(F.col("row").getField(n).alias(n) for n in names), *(c.alias(k) for k, c in added.items()))


def running_totals(docs: DataFrame, source: str, amount: Column, seed: int) -> tuple[DataFrame, DataFrame]:
    """Rows in a seeded random order within their source, and the totals by source.

    The first table has ``row`` (the input), ``source``, ``spot`` (the place in
    the random order), ``amount``, ``before`` (the amounts of the source's
    rows ahead of this one) and ``total`` (of its source).  The second has
    ``source`` and ``total``.  A null source is a source of its own; equal
    rows are interchangeable.
    """
    buckets = bucket_count(docs.count())
    rows = packed(docs, source=F.col(source), amount=amount.cast("long"),
                  spot=F.shiftrightunsigned(F.xxhash64(F.lit(seed), *docs.columns), 1))
    rows = rows.withColumns({
        "stratum": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "bucket": F.shiftright(F.shiftright("spot", 31) * buckets, 32)})
    held = saved(rows.groupBy("stratum", "source", "bucket").agg(F.sum("amount").alias("held")))
    of_source = Window.partitionBy("stratum")
    ahead = of_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("stratum", "bucket", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("offset"),
                          F.sum("held").over(of_source).alias("total"))
    inside = Window.partitionBy("stratum", "bucket").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(saved(offsets), ["stratum", "bucket"]).select(
        "row", "source", "spot", "amount", "total",
        (F.col("offset") + F.coalesce(F.sum("amount").over(inside), F.lit(0))).alias("before"))
    return placed, held.groupBy("source").agg(F.sum("held").alias("total"))
