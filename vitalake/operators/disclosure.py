"""Group totals that are safe to share: no published figure covers fewer than a given number of persons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import saved


def safe_groups(rows: DataFrame, levels: Sequence[Sequence[str]], sums: Sequence[str], least: int = 11) -> DataFrame:
    """Totals of `sums` over groups of at least `least` rows, each row counted in one group at most.

    Rows are grouped by the columns of the first level.  Those of groups that
    are too small are grouped again by the next level, which has fewer of the
    same columns (the last one may have none), and so on; what still is in too
    small a group at the end is left out.  ``detail`` counts the levels from
    the last one, which is 1; columns that a level leaves out are null, and
    ``persons`` counts the rows.  Null values form groups of their own.  Rows
    are read and shuffled once: every further level adds up the groups left
    over from the one before it.
    """
    by, totals = levels[0], ("persons", *sums)
    left = saved(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("persons"), *(F.sum(c).alias(c) for c in sums)))
    published = None
    for k, level in enumerate(levels):
        held = [F.col(c) if c in level else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in by]
        groups = left.groupBy(*level).agg(*(F.sum(c).alias(c) for c in totals)).where(F.col("persons") >= least)
        found = groups.select(F.lit(len(levels) - k).alias("detail"), *held, *totals)
        published = found if published is None else published.unionByName(found)
        if level:
            together = F.sum("persons").over(Window.partitionBy(*level))
            left = left.withColumn("together", together).where(F.col("together") < least).drop("together")
    return published
