"""Record history over bronze: time travel, slowly changing intervals and change logs.

Bronze keeps every delivered version.  A *version* of a record is one row
per (key, delivery time), chosen by the same tie rule as the latest version.
Windows here run per key over that key's versions, whose number is bounded
by the number of deliveries, not by the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.versions import latest_per_key

TRACKED = ("ADDRESS", "CITY", "STATE", "COUNTY", "ZIP", "MARITAL", "DEATHDATE")
DEFAULT_AS_OF = dt.datetime(2024, 7, 15, tzinfo=dt.timezone.utc)


def as_of(df: DataFrame, keys: Sequence[str], at: dt.datetime | Column = DEFAULT_AS_OF,
          arrival: str = "delivered_at") -> DataFrame:
    """The latest version of every key among rows that had arrived by `at` (inclusive).

    The arrival filter sits below the aggregation, so Parquet row groups
    wholly after `at` are skipped by the scan.
    """
    bound = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return latest_per_key(df.where(F.col(arrival) <= bound), keys, arrival)


def versions(df: DataFrame, keys: Sequence[str], arrival: str = "delivered_at") -> DataFrame:
    """One row per key and arrival time, ties broken on the other columns."""
    return latest_per_key(df, list(keys) + [arrival], order_by=None)


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def scd2_intervals(df: DataFrame, keys: Sequence[str] = ("Id",), tracked: Sequence[str] = TRACKED,
                   arrival: str = "delivered_at") -> DataFrame:
    """Validity intervals of each distinct state of the `tracked` columns per key.

    Consecutive versions with the same tracked values form one interval,
    which starts at its first version's arrival and ends where the next
    interval starts (open for the current one).
    """
    keys = list(keys)
    v = versions(df, keys, arrival).select(*keys, *tracked, arrival)
    order = Window.partitionBy(*keys).orderBy(arrival)
    prev = {c: F.lag(c).over(order) for c in tracked}
    v = v.withColumns({f"__prev_{c}": p for c, p in prev.items()}).withColumn("__n", F.row_number().over(order))
    same = reduce(lambda a, b: a & b, [_same(c, f"__prev_{c}") for c in tracked])
    starts = v.where((F.col("__n") == 1) | ~same).select(*keys, *tracked, F.col(arrival).alias("valid_from"))
    nxt = Window.partitionBy(*keys).orderBy("valid_from")
    return starts.withColumn("valid_to", F.lead("valid_from").over(nxt)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def change_log(df: DataFrame, keys: Sequence[str] = ("Id",), tracked: Sequence[str] = TRACKED,
               arrival: str = "delivered_at") -> DataFrame:
    """One row per tracked column that changed between consecutive versions of a key."""
    keys = list(keys)
    v = versions(df, keys, arrival).select(*keys, *[F.col(c).cast("string").alias(c) for c in tracked], arrival)
    order = Window.partitionBy(*keys).orderBy(arrival)
    v = v.withColumns({f"__prev_{c}": F.lag(c).over(order) for c in tracked}).withColumn(
        "__n", F.row_number().over(order))
    changes = F.array(*[
        F.when(~_same(c, f"__prev_{c}"), F.struct(F.lit(c).alias("column"), F.col(f"__prev_{c}").alias("old_value"),
                                                    F.col(c).alias("new_value")))
        for c in tracked
    ])
    out = v.where(F.col("__n") > 1).select(*keys, F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("__c"),
                                           F.col(arrival).alias("changed_at"))
    return out.select(*keys, "__c.column", "__c.old_value", "__c.new_value", "changed_at")
