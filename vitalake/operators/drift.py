"""How differently the values of a column are distributed in successive loads.

The distance of two loads is the largest difference, over all values, between
their shares of rows with a value up to that one (the Kolmogorov-Smirnov
statistic).  Rows are first counted by value.  The counts are then sorted into
ranges over all tasks, summed inside each range, and offset by the ranges
before it, so a column with very many values is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.parsing import date_of_instant
from vitalake.session import saved
from vitalake.sources.feeds import DELIVERED_AT, FEEDS, LINEAGE, Feed

VALUE = ("whole", "number", "text")  # only the one of the column's type is filled; null sorts first, NaN last
LEAST_DISTANCE = 0.1
REFERENCES = ("Id", "PATIENT", "ENCOUNTER")


def _values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per row and column, with its value in the column for its type."""
    kinds = {"bigint": "whole", "int": "whole", "double": "number", "string": "text"}
    types, casts = dict(rows.dtypes), {"whole": "bigint", "number": "double", "text": "string"}
    return rows.select("load_date", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), *[(F.col(f"`{c}`") if kinds[types[c]] == v else F.lit(None)).cast(casts[v]).alias(v) for v in VALUE])
        for c in columns])))


def load_drift(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distance of every load from the one before it, per column.

    `rows` has a ``load_date``.  ``drifted`` asks for a distance that is both
    large in itself and beyond what two loads of these sizes show by chance.
    """
    sizes = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
    by_date = Window.orderBy("load_date")  # one row per load
    loads = saved(sizes.select("load_date", "rows", F.lag("load_date").over(by_date).alias("previous_date"), F.lag("rows").over(by_date).alias("previous_rows"))
                  .where(F.col("previous_date").isNotNull()))
    counts = _values(rows, columns).groupBy("column", *VALUE, "load_date").agg(F.count(F.lit(1)).alias("n"))
    # Each load is compared twice: with the load before it and with the one after it.
    sides = loads.select(F.col("load_date").alias("pair"), F.inline(F.array(
        F.struct("load_date", F.lit(1).alias("new")), F.struct(F.col("previous_date").alias("load_date"), F.lit(0).alias("new")))))
    paired = counts.join(sides, "load_date").select("column", "pair", *VALUE, (F.col("n") * F.col("new")).alias("n_new"), (F.col("n") * (1 - F.col("new"))).alias("n_old"))
    ranged = saved(paired.repartitionByRange("column", "pair", *VALUE).withColumn("range", F.spark_partition_id()))
    group = ["column", "pair"]
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group, "range").agg(F.sum("n_new").alias("new"), F.sum("n_old").alias("old")).select(
        *group, "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("new", "old")])
    up_to = Window.partitionBy(*group, "range").orderBy(*VALUE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select(*group, "range", F.sum("n_new").over(up_to).alias("new"), F.sum("n_old").over(up_to).alias("old"))
    share = (F.col("new") + F.col("new_before")) / F.col("rows") - (F.col("old") + F.col("old_before")) / F.col("previous_rows")
    found = summed.join(offsets, [*group, "range"]).join(loads.withColumnRenamed("load_date", "pair"), "pair").groupBy(
        *group, "previous_date", "rows", "previous_rows").agg(F.max(F.abs(share)).alias("distance"))
    chance = 2 * F.sqrt(1 / F.col("rows") + 1 / F.col("previous_rows"))
    return found.select(F.col("pair").alias("load_date"), "column", "previous_date", "rows", "previous_rows", "distance",
                        (F.col("distance") > F.greatest(F.lit(LEAST_DISTANCE), chance)).alias("drifted"))


def feed_drift(tables: Mapping[str, DataFrame], feeds: Mapping[str, Feed] = FEEDS) -> DataFrame:
    """`load_drift` of every feed by UTC date of arrival, in all columns that tell neither who nor when."""
    parts = []
    for name, rows in tables.items():
        feed = feeds[name]
        skipped = {*REFERENCES, *feed.identifiers, *feed.date_columns, *feed.time_columns, *LINEAGE}
        dated = rows.withColumn("load_date", date_of_instant(F.col(DELIVERED_AT))).where(F.col("load_date").isNotNull())
        parts.append(load_drift(dated, [c for c in rows.columns if c not in skipped]).select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, parts)
