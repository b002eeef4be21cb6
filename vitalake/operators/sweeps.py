"""Running sums that stay parallel when one group is very large.

A running sum over a group's ordered events normally needs the whole group
in one task.  Here each group is cut into buckets of its ordering key (for
example calendar months of an event time): the running sum is taken inside
each bucket, and each bucket is offset by the total of the buckets before
it, which is a running sum over a handful of bucket totals.  A group with
events spread over many buckets is therefore processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    bucket: Column,
    out: str = "running",
) -> DataFrame:
    """Add `out`, the sum of `value` over the rows of the group up to and including this row.

    `bucket` must be non-decreasing in `order` within a group; rows are
    ordered by `order` inside a bucket.  The running value and the bucket
    total share one window partitioning, so the input is shuffled once; the
    offsets of earlier buckets come from a window over one row per bucket.
    """
    groups = list(groups)
    part = Window.partitionBy(*groups, "__bucket")
    b = df.withColumn("__bucket", bucket).withColumns({
        "__local": F.sum(value).over(part.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__total": F.sum(value).over(part)})
    totals = b.groupBy(*groups, "__bucket").agg(F.max("__total").alias("__total"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__off"))
    return b.join(offsets, groups + ["__bucket"]).withColumn(out, F.col("__off") + F.col("__local")).drop(
        "__bucket", "__local", "__total", "__off")


def month_bucket(ts: Column) -> Column:
    """Months since 1970 of a timestamp, a bucket key that grows with time."""
    return ((F.year(ts) - 1970) * 12 + F.month(ts)).cast("int")


def first_after(queries: DataFrame, targets: DataFrame, groups: Sequence[str], time: str, out: str,
                bucket: Callable[[Column], Column] = month_bucket) -> DataFrame:
    """Add `out` to each query row: the earliest target `time` of its group strictly after its own `time`.

    Inside the query's bucket a window finds the next target; targets in
    later buckets are summarized by their minimum per (group, bucket) and a
    window over those few rows per group gives the minimum of all later
    buckets.  A target at exactly the query's time is not "after" it.
    """
    groups = list(groups)
    q = queries.withColumns({"__b": bucket(F.col(time)), "__kind": F.lit(1)})
    t = targets.select(*groups, time).withColumns({"__b": bucket(F.col(time)), "__kind": F.lit(0)})
    both = q.unionByName(t, allowMissingColumns=True)
    # Latest first, so that the frame only grows and each row costs the same.
    following = Window.partitionBy(*groups, "__b").orderBy(F.col(time).desc(), F.col("__kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    near = both.withColumn("__near", F.min(F.when(F.col("__kind") == 0, F.col(time))).over(following)).where(
        F.col("__kind") == 1)
    mins = t.groupBy(*groups, "__b").agg(F.min(time).alias("__m")).withColumn("__kind", F.lit(0))
    marks = q.select(*groups, "__b").distinct().withColumns({"__m": F.lit(None).cast(mins.schema["__m"].dataType),
                                                             "__kind": F.lit(1)})
    later_rows = Window.partitionBy(*groups).orderBy(F.col("__b").desc(), F.col("__kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = mins.unionByName(marks).withColumn("__later", F.min("__m").over(later_rows)).where(
        F.col("__kind") == 1).select(*groups, "__b", "__later")
    return near.join(later, groups + ["__b"], "left").withColumn(out, F.least("__near", "__later")).drop(
        "__b", "__kind", "__near", "__later")
