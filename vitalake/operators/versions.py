"""Choosing record versions: the latest version per key, and distinct records.

Feeds re-send records: exact repeats inside a file, whole files delivered
twice, corrections in later files.  The version order is arrival
(``delivered_at``); ties are broken deterministically by the other columns
in table order (nulls first, text by code point), so the survivor never
depends on partitioning.

The latest version is a grouped ``max`` over a struct that puts the arrival
time first and the other columns after it.  Spark compares structs field by
field with nulls first, which is exactly the version order, and the ``max``
is computed partially on each map task before the shuffle, so a key holding
a large share of the rows is collapsed where it is read instead of being
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_V = "__version"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null part of the key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | None = "delivered_at") -> DataFrame:
    """One row per key: the greatest by `order_by`, ties to the greatest on the other columns.

    Rows with a null key part are dropped.  With `order_by` None the rows are
    ranked on all non-key columns in table order only.  Columns come out in
    the input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    ranked = ([order_by] if order_by else []) + rest
    if not ranked:
        return non_null_keys(df, keys).select(*keys).distinct()
    packed = F.struct(*[_q(c).alias(c) for c in ranked])
    grouped = non_null_keys(df, keys).groupBy(*[_q(k) for k in keys]).agg(F.max(packed).alias(_V))
    return grouped.select(*[(_q(c) if c in keys else F.col(f"{_V}.`{c}`").alias(c)) for c in df.columns])


def distinct_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of `columns` (nulls equal to nulls), other columns dropped."""
    return df.select(*[_q(c) for c in columns]).distinct()


def records_with_copies(
    df: DataFrame, columns: Sequence[str], arrival: str = "delivered_at"
) -> DataFrame:
    """Distinct records of `columns` with the first arrival and the number of copies of each."""
    return df.groupBy(*[_q(c) for c in columns]).agg(
        F.min(_q(arrival)).alias("first_delivered_at"), F.count(F.lit(1)).alias("copies")
    )
