"""Gold jobs: publish the star schema, and keep the encounter fact current."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.keys import text_surrogate_key
from vitalake.operators import gold
from vitalake.operators.cleaning import clean_patients
from vitalake.operators.merge import upsert
from vitalake.operators.versions import latest_per_key
from vitalake.plans.lineage import epoch_micros
from vitalake.plans.silver import delivered, new_deliveries
from vitalake.plans.storage import Lake
from vitalake.session import saved
from vitalake.sources.feeds import ENCOUNTERS


class KeyCollisionError(ValueError):
    """Two natural keys hashed to the same surrogate key."""


def _check_surrogates(dim: DataFrame, key: str, natural: str) -> None:
    clash = dim.groupBy(key).agg(F.count_distinct(natural).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if clash:
        raise KeyCollisionError(f"surrogate key {clash[0][key]} is shared by several {natural} values")


def build_star(spark: SparkSession, patients: DataFrame, encounters: DataFrame, medications: DataFrame,
               lake_root: str, latest: DataFrame | None = None) -> DataFrame:
    """Write dim_patient, dim_date, fact_encounters and fact_medications; one row count per table.

    Each table is published on its own; the dimension is
    checked for surrogate-key collisions before anything is written, and the
    facts are written from the published dimension, so every fact key
    resolves to a dimension row (or to the unknown member).  `latest` holds
    the latest version of every encounter, where silver has worked it out.
    """
    lake = Lake(spark, lake_root)
    dim = gold.dim_patient(clean_patients(patients))
    _check_surrogates(dim.where(F.col("patient_id").isNotNull()), "patient_sk", "patient_id")
    lake.publish(dim, "dim_patient")
    lake.publish(gold.dim_date(encounters.select("START").union(medications.select("START"))), "dim_date")
    dim = lake.read("dim_patient")
    latest = latest_per_key(encounters, ENCOUNTERS.key) if latest is None else latest
    lake.publish(gold.fact_encounters(latest, dim), "fact_encounters")
    lake.publish(gold.fact_medications(medications, encounters, dim), "fact_medications")
    counts = [(t, lake.read(t).count()) for t in ("dim_patient", "dim_date", "fact_encounters", "fact_medications")]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


FACT = "fact_encounters"
#: Column of a refreshed fact: the hash of the patient's Id, also where no such patient is known.
PATIENT_HASH = "patient_hash"


def _in_order(new: DataFrame, done: DataFrame) -> bool:
    """Whether every new delivery arrived after all of those merged before."""
    last = done.agg(F.max("delivered_at").alias("last"))
    return new.crossJoin(last).where(~F.coalesce(F.col("delivered_at") > F.col("last"), F.lit(False))).isEmpty()


def _rekeyed(fact: DataFrame, changed: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact with new keys for those of the `changed` patients that became known, or stopped being so."""
    ids = changed.select(text_surrogate_key("Id").alias(PATIENT_HASH)).where(F.col(PATIENT_HASH).isNotNull()).distinct()
    now = gold.with_patient_key(ids.withColumn("patient_sk", F.col(PATIENT_HASH)), dim).withColumnRenamed("patient_sk", "__now")
    held = fact.select(PATIENT_HASH, "patient_sk").distinct()
    moved = saved(held.join(now, PATIENT_HASH).where("patient_sk <> __now").select(PATIENT_HASH, "__now"))
    return fact.join(moved, PATIENT_HASH, "left").withColumn("patient_sk", F.coalesce("__now", "patient_sk")).select(*fact.columns)


def refresh_fact(spark: SparkSession, patients: DataFrame, encounters: DataFrame, lake_root: str,
                 until: dt.datetime | None = None) -> DataFrame:
    """Merge every delivery that arrived by `until` (all when None) and is not yet in fact_encounters into it.

    Only delivered encounters are computed again and upserted by encounter
    id.  Each fact keeps the hash of its patient's Id (``patient_hash``), so
    one whose patient arrived late, or stopped surviving cleaning, is re-keyed
    in place.  Encounters of a delivery that arrived before others already
    merged are looked up in the whole history.  The fact is published together
    with the deliveries it holds: a run stopped before that is simply
    repeated, and one without news writes nothing.
    """
    lake = Lake(spark, lake_root)
    feeds = {"patients": patients, "encounters": encounters}
    if until is not None:
        feeds = {n: df.where(F.unix_micros("delivered_at") <= F.lit(epoch_micros(until))) for n, df in feeds.items()}
    done = lake.progress(FACT)
    if done is not None and PATIENT_HASH not in lake.read(FACT).columns:
        done = None
    news = {n: saved(new_deliveries(df, None if done is None else done.where(F.col("feed") == n).drop("feed")))
            for n, df in feeds.items()}
    if done is not None and all(n.isEmpty() for n in news.values()):
        return lake.read(FACT)
    held = reduce(DataFrame.union, [df.withColumn("feed", F.lit(n)) for n, df in news.items()])
    arrived = delivered(feeds["encounters"], news["encounters"])
    if done is not None and not _in_order(news["encounters"], done.where("feed = 'encounters'")):
        arrived = feeds["encounters"].join(arrived.select("Id"), "Id", "left_semi").select(*encounters.columns)
    rows = gold.encounter_rows(latest_per_key(arrived, ENCOUNTERS.key)).withColumn(PATIENT_HASH, F.col("patient_sk"))
    if done is None:
        fact = gold.with_patient_key(rows, gold.dim_patient(clean_patients(feeds["patients"])))
    else:
        changed = delivered(feeds["patients"], news["patients"]).select("Id")
        named = changed.union(arrived.select("PATIENT"))
        dim = saved(gold.dim_patient(clean_patients(feeds["patients"].join(named, "Id", "left_semi").select(*patients.columns)))
                    .select("patient_sk", "patient_id"))
        fact = upsert(_rekeyed(lake.read(FACT), changed, dim), saved(gold.with_patient_key(rows, dim)), ["encounter_id"])
        held = done.union(held)
    lake.publish(fact, FACT, held)
    return lake.read(FACT)
