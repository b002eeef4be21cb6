"""The whole medallion flow as one resumable job: landing files -> bronze -> silver -> gold.

1. New delivered files are ingested into bronze exactly once (file streams
   with an available-now trigger, see `vitalake.streaming.ingest`).
2. Each entity's new deliveries are applied to silver in arrival order
   (`vitalake.plans.silver.curate_incremental`), reading bronze history.
3. The gold star is rebuilt from bronze history (`vitalake.plans.gold.build_star`).

Every step records its own progress, so the job can be stopped at any
moment and simply run again; scheduling it is left to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitalake.plans.gold import build_star
from vitalake.plans.silver import ENTITIES, bronze_history, curate_incremental
from vitalake.plans.storage import Lake
from vitalake.streaming.ingest import ingest_available


def refresh_lakehouse(spark: SparkSession, landing: str, lake_root: str, build_gold: bool = True,
                      since: dt.date | None = None) -> DataFrame:
    """Run ingest, incremental curation and the gold build; one row per step with its outcome.

    With `since`, curation reads only bronze partitions loaded on or after
    that date; give the date of the last run in which every step was ok.
    """
    status = ingest_available(spark, landing, lake_root)
    lake = Lake(spark, lake_root)
    out = [(f"bronze_{name}", s, None) for name, s in status.items()]
    for name, entity in ENTITIES.items():
        if status.get(name) != "ok":
            out.append((entity.table, "skipped", None))
            continue
        try:
            rows = curate_incremental(spark, bronze_history(lake, name, since), lake_root, entity).count()
            out.append((entity.table, "ok", rows))
        except Exception as exc:  # one failing entity does not stop the others
            out.append((entity.table, f"failed: {type(exc).__name__}: {exc}", None))
    if build_gold and all(status.get(n) == "ok" for n in ("patients", "encounters", "medications")):
        star = build_star(spark, bronze_history(lake, "patients"), bronze_history(lake, "encounters"),
                          bronze_history(lake, "medications"), lake_root)
        out += [(r["table_name"], "ok", r["rows"]) for r in star.collect()]
    return spark.createDataFrame(out, "step string, status string, rows bigint")
