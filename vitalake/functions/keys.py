"""Surrogate keys for gold dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def text_surrogate_key(c: str | Column) -> Column:
    """A bigint that depends only on the text, never -1 and never null for a non-null text.

    The key is the 64-bit xxHash of the value, so it is the same in every run
    and at every data volume and needs no shuffle or lookup table to assign.
    The one value that would hash to the reserved unknown member (-1) is
    moved to -2.  Distinct texts colliding on 64 bits is possible in
    principle; dimension builders verify uniqueness before publishing.
    """
    c = F.col(c) if isinstance(c, str) else c
    h = F.xxhash64(c)
    return F.when(c.isNotNull(), F.when(h == F.lit(UNKNOWN_KEY), F.lit(-2).cast("bigint")).otherwise(h))
