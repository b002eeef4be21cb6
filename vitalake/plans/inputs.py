"""Curated inputs derived from raw feed history, shared by many jobs.

* latest encounters: one row per non-null encounter Id, the latest delivered version;
* latest conditions: one row per (PATIENT, CODE, START), the latest reported version;
* clean patients: the patient cleaning rules over the whole history;
* medication records: distinct dispensing records, lineage ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators.cleaning import clean_patients
from vitalake.operators.gold import medication_records
from vitalake.operators.versions import latest_per_key
from vitalake.sources.feeds import CONDITIONS, ENCOUNTERS, FEEDS, load_feed


def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed's stored history."""
    return load_feed(spark, folder, name)


def all_feeds(spark: SparkSession, folder: str, names=tuple(FEEDS)) -> dict[str, DataFrame]:
    """The stored history of several feeds by name."""
    return {n: load_feed(spark, folder, n) for n in names}


def latest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every encounter Id."""
    return latest_per_key(load_feed(spark, folder, "encounters"), ENCOUNTERS.key)


def latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every condition key."""
    return latest_per_key(load_feed(spark, folder, "conditions"), CONDITIONS.key)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean patients over the whole patient history."""
    return clean_patients(load_feed(spark, folder, "patients"))


def med_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct medication records, lineage ignored."""
    return medication_records(load_feed(spark, folder, "medications"))
