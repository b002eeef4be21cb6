"""Routine curation: merge new load dates of the bronze catalog tables into the existing silver tables."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.merge import upsert_counted
from vitalake.plans.bronze import bronze_table
from vitalake.plans.lineage import stamp_load_time, utc
from vitalake.plans.silver import ENTITIES, Entity, write_silver
from vitalake.plans.storage import Lake
from vitalake.session import saved
from vitalake.sources.files import read_table

log = logging.getLogger(__name__)

BRONZE_LINEAGE = ("ingested_at", "ingest_date")


def new_loads(spark: SparkSession, table: str, since: dt.date) -> DataFrame:
    """Rows of a bronze catalog table loaded on or after a date; older partitions are not read."""
    return read_table(spark, table).where(F.col("ingest_date") >= F.lit(since)).drop(*BRONZE_LINEAGE)


def merge_entity(lake: Lake, entity: Entity, batch: DataFrame, at: dt.datetime) -> tuple[int, int, int, int]:
    """Merge one batch into an entity's silver table; returns rows read, inserted, updated and held afterwards.

    The table is written once, and the keys that it held already are counted
    while it is written.  An entity without a key gets every row appended.
    """
    read = batch.count()
    prepared = stamp_load_time(entity.clean(batch), utc(at))
    if not entity.keys:
        write_silver(lake, entity.table, prepared, ())
        return read, read, 0, lake.read(entity.table).count()
    prepared = saved(prepared)
    inserted, updated = prepared.count(), 0
    if lake.exists(entity.table):
        content, matched = upsert_counted(lake.read(entity.table), prepared, entity.keys)
        lake.publish(content, entity.table, lake.progress(entity.table))
        updated = int(matched.get["rows"])
        inserted -= updated
    else:
        lake.publish(prepared, entity.table)
    return read, inserted, updated, lake.read(entity.table).count()


def merge_new_loads(spark: SparkSession, database: str, lake_root: str, since: dt.date, at: dt.datetime | None = None,
                    entities: dict[str, Entity] = ENTITIES) -> DataFrame:
    """Merge what was loaded on or after `since` into silver; one row of counts per entity.

    Bronze tables are found by name, ``<database>.bronze_<feed>``.  A failing
    entity is reported, keeps its old silver table and does not stop the
    others.  Merging the same loads again changes no keyed row count.
    """
    lake, at = Lake(spark, lake_root), utc(at)

    def one(name: str, entity: Entity) -> tuple:
        try:
            return name, "ok", *merge_entity(lake, entity, new_loads(spark, f"{database}.{bronze_table(name)}", since), at)
        except Exception as exc:  # isolate each entity
            log.error("merge of %s failed: %s", name, exc)
            return name, "failed", None, None, None, None

    with ThreadPoolExecutor(max_workers=max(1, len(entities))) as pool:
        rows = list(pool.map(lambda item: one(*item), entities.items()))
    return spark.createDataFrame(rows, "dataset string, status string, rows_read long, inserted long, updated long, rows_in_silver long")
