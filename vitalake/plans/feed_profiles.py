"""A profile of every feed column that grows load by load, without reading earlier loads again.

A load is what arrived on one UTC date.  Each load is read once and leaves
one small stored row per column: exact counts and extremes, a HyperLogLog
sketch of the distinct values and a KLL sketch of the quantiles.  Such rows
merge, so the profile of a feed up to any date comes from stored rows alone.
Add a load once all its files have arrived; a date that is stored already is
skipped.  Rows without an arrival time belong to no load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.plans.lineage import utc_date_of
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import DELIVERED_AT, FEEDS, LINEAGE, Feed

TABLE = "feed_profiles"
DISTINCT_LG_K = 14  # 2^14 registers: a standard error of about 0.8% of the distinct count
QUANTILE_K = 1000  # a rank error of about 0.3%


def load_profiles(rows: DataFrame, feed: Feed) -> DataFrame:
    """One mergeable profile row per load date and column of a feed, from a single pass over its rows."""
    columns = [c for c in rows.columns if c not in LINEAGE]
    figures, profiles = [F.count(F.lit(1)).alias("rows")], []
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`")
        # Hashes also count empty texts, which the sketch itself would pass over.
        figures += [F.count_if(value.isNull()).alias(f"n{i}"),
                    F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_LG_K).alias(f"d{i}")]
        low = high = F.lit(None).cast("double")
        sketch = F.lit(None).cast("binary")
        if c in feed.measures:
            number = F.when(~F.isnan(value.cast("double")), value.cast("double"))
            figures += [F.min(number).alias(f"l{i}"), F.max(number).alias(f"h{i}"), F.kll_sketch_agg_double(number, QUANTILE_K).alias(f"q{i}")]
            low, high, sketch = F.col(f"l{i}"), F.col(f"h{i}"), F.col(f"q{i}")
        profiles.append(F.struct(F.lit(c).alias("column"), "rows", F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("distinct_sketch"),
                                 low.alias("min"), high.alias("max"), sketch.alias("quantile_sketch")))
    dated = rows.withColumn("load_date", utc_date_of(F.col(DELIVERED_AT))).where(F.col("load_date").isNotNull())
    return dated.groupBy("load_date").agg(*figures).select(F.lit(feed.name).alias("dataset"), "load_date", F.inline(F.array(*profiles)))


def add_loads(lake: Lake, tables: Mapping[str, DataFrame], feeds: Mapping[str, Feed] = FEEDS) -> None:
    """Store profiles of the load dates that a feed has no profile of yet; all become visible in one write."""
    stored: dict[str, list] = {name: [] for name in tables}
    if lake.exists(TABLE):
        for r in lake.read(TABLE).select("dataset", "load_date").distinct().collect():
            stored.setdefault(r["dataset"], []).append(r["load_date"])
    fresh = [load_profiles(rows.where(~utc_date_of(F.col(DELIVERED_AT)).isin(stored[name])), feeds[name]) for name, rows in tables.items()]
    lake.append(reduce(DataFrame.unionByName, fresh), TABLE)


def profiles_to_date(profiles: DataFrame) -> DataFrame:
    """For each load date, the profile of all rows loaded up to and including it, merged from stored profiles."""
    so_far = Window.partitionBy("dataset", "column").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = profiles.select(
        "dataset", "load_date", "column", F.sum("rows").over(so_far).alias("rows"), F.sum("nulls").over(so_far).alias("nulls"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct"), F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
        F.kll_merge_agg_double("quantile_sketch").over(so_far).alias("quantiles"))
    quantile = [F.when(F.col("min").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(p / 100))).alias(f"p{p}") for p in (25, 50, 75)]
    return merged.select("dataset", "load_date", "column", "rows", "nulls", F.hll_sketch_estimate("distinct").alias("distinct_approx"),
                         "min", *quantile, "max")
