"""Erasure of persons on request, from bronze, silver and gold tables, under every Id they are registered with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.keys import text_surrogate_key
from vitalake.operators.graph import IDENTIFIER_COLUMNS, identity_links
from vitalake.operators.versions import latest_per_key
from vitalake.plans.bronze import bronze_table
from vitalake.plans.gold import PATIENT_HASH
from vitalake.plans.lineage import INGEST_DATE
from vitalake.plans.storage import Lake
from vitalake.session import saved
from vitalake.sources.feeds import FEEDS

#: Curated tables that hold patient Ids, and the column they are in.
PATIENT_COLUMNS = {
    "silver_patients": "Id", "silver_encounters": "PATIENT", "silver_conditions": "PATIENT", "silver_medications": "PATIENT",
    "quarantine_patients": "Id", "screened_patients": "Id", "patient_persons": "Id", "dim_patient": "patient_id",
    "fact_encounters_source": "PATIENT",
}
#: Facts know patients by surrogate key only; a refreshed one also keeps that of unknown patients.
FACTS = ("fact_encounters", "fact_medications")
#: Up to so many covered Ids are sent to all executors, so that no table is shuffled to find their rows.
MOST_SENT = 500_000


def covered_ids(requests: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct requested Ids and all others in their clusters."""
    asked = requests.select("Id").where("Id is not null").distinct()
    clusters = links.join(asked, "Id", "left_semi").select("cluster_id").distinct()
    return asked.union(links.join(clusters, "cluster_id", "left_semi").select("Id")).distinct()


def _without(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    return rows.join(ids.select(F.col("Id").alias(column)), column, "left_anti").select(*rows.columns)


def patients_left(patients: DataFrame, covered: DataFrame) -> DataFrame:
    """Patient rows that stay: no covered Id, and no missing Id beside an identifier of a covered person."""
    erased = patients.join(covered, "Id", "left_semi")
    nameless = patients.where("Id is null")
    for c in IDENTIFIER_COLUMNS:
        known = erased.select(c).where((F.col(c) != "") & F.col(c).isNotNull()).distinct()
        nameless = nameless.join(known, c, "left_anti").select(*patients.columns)
    return _without(patients.where("Id is not null"), covered, "Id").unionByName(nameless)


def erase_persons(spark: SparkSession, lake_root: str, requests: DataFrame) -> DataFrame:
    """Remove the persons whose Ids are requested; one row of counts per bronze feed.

    Every table is written anew without the removed rows and then swapped in,
    so a failed write leaves it readable.  The bronze patients, which tell the
    further Ids of a person, come last: a run that stopped halfway is completed
    by repeating it.  Earlier content stays on disk until the folders named by
    `Lake.superseded` are deleted.
    """
    lake = Lake(spark, lake_root)
    patients = lake.read(bronze_table("patients"))
    covered = saved(covered_ids(requests, identity_links(latest_per_key(patients, FEEDS["patients"].key))))
    if covered.count() <= MOST_SENT:
        covered = F.broadcast(covered)
    for table, column in PATIENT_COLUMNS.items():
        if lake.exists(table):
            lake.publish(_without(lake.read(table), covered, column), table, lake.progress(table))
    keys = covered.select(text_surrogate_key("Id").alias("Id"))
    for table in FACTS:
        if lake.exists(table):
            fact = lake.read(table)
            column = PATIENT_HASH if PATIENT_HASH in fact.columns else "patient_sk"
            lake.publish(_without(fact, keys, column), table, lake.progress(table))
    counts = []
    for feed in sorted(FEEDS, key=lambda name: name == "patients"):
        table, held = bronze_table(feed), lake.read(bronze_table(feed))
        left = patients_left(held, covered) if feed == "patients" else _without(held, covered, "PATIENT")
        before = held.count()
        lake.publish(left, table, partition_by=[c for c in held.columns if c == INGEST_DATE])
        after = lake.read(table).count()
        counts.append((feed, before, before - after, after))
    return spark.createDataFrame(counts, "dataset string, rows_before long, rows_removed long, rows_left long")
