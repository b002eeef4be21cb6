"""Withdrawal of a month's faulty files: bronze and silver end up as if they had never arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.versions import non_null_keys
from vitalake.plans.bronze import bronze_table
from vitalake.plans.lineage import INGEST_DATE, LOADED_AT, stamp_load_time, utc
from vitalake.plans.loads import BRONZE_LINEAGE
from vitalake.plans.silver import ENTITIES, Entity
from vitalake.plans.storage import Lake
from vitalake.session import saved


def _changes(before: DataFrame, after: DataFrame, keys: list[str]) -> tuple[int, int, int]:
    """Keys only in `before`, only in `after`, and in both with different values (load time aside, nulls equal)."""
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*(c for c in sorted(df.columns) if c != LOADED_AT)).alias(name))
    both = packed(before, "old").join(packed(after, "new"), keys, "full")
    old, new = F.col("old"), F.col("new")
    return tuple(both.agg(F.count_if(new.isNull()), F.count_if(old.isNull()), F.count_if(old != new)).first())


def withdraw_from_entity(lake: Lake, entity: Entity, file: str, at: dt.datetime) -> tuple[int, int, int, int, int]:
    """Withdraw one file from an entity; returns bronze rows removed, silver keys removed, added and changed, and silver rows left.

    Only keys that the file names are worked out again, from their other
    versions.  Bronze is replaced last, so a run that stopped is completed by
    repeating it.
    """
    bronze = lake.read(bronze_table(entity.name))
    faulty = F.col("source_file").eqNullSafe(F.lit(file))
    removed, silver = bronze.where(faulty).count(), lake.read(entity.table)
    if not removed:
        return 0, 0, 0, 0, silver.count()
    remaining, keys = bronze.where(~faulty), list(entity.keys)
    if keys:
        named = saved(non_null_keys(bronze.where(faulty).select(*keys), keys).distinct())
        versions = remaining.drop(*BRONZE_LINEAGE)
        fresh = saved(stamp_load_time(entity.clean(versions.join(named, keys, "left_semi").select(*versions.columns)), utc(at)))
        changes = _changes(silver.join(named, keys, "left_semi"), fresh, keys)
        kept = silver.join(named, keys, "left_anti").select(*silver.columns)
        lake.publish(kept.unionByName(fresh), entity.table, lake.progress(entity.table))
    else:
        left = silver.where(~faulty)
        changes = (silver.count() - left.count(), 0, 0)
        lake.publish(left, entity.table)
    lake.publish(remaining, bronze_table(entity.name), partition_by=[c for c in bronze.columns if c == INGEST_DATE])
    return removed, *changes, lake.read(entity.table).count()


def withdraw_month(spark: SparkSession, lake_root: str, month: str, at: dt.datetime | None = None,
                   entities: dict[str, Entity] = ENTITIES) -> DataFrame:
    """Withdraw every feed's file of a month, such as ``2024-09``; one row of counts per feed.

    Withdrawing a month again changes nothing.  Earlier content stays on disk
    until the folders named by `Lake.superseded` are deleted.
    """
    lake = Lake(spark, lake_root)
    rows = [(name, *withdraw_from_entity(lake, entity, f"{name}_{month}.csv", utc(at))) for name, entity in entities.items()]
    return spark.createDataFrame(rows, "dataset string, bronze_removed long, silver_removed long, silver_added long, silver_changed long, silver_rows long")
