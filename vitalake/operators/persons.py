"""Real persons behind patient records that were registered under several Ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT = {"BIRTHDATE": "birth_date", "DEATHDATE": "death_date", "GENDER": "gender", "MARITAL": "marital", "CITY": "city", "STATE": "state"}
ACTIVITY = ("encounter_count", "encounter_cost", "medication_count", "medication_cost")


def person_members(clean: DataFrame, links: DataFrame) -> DataFrame:
    """``(Id, person_id)`` for every clean patient: its cluster of linked records, or the Id itself where there is none."""
    clusters = links.select("Id", "cluster_id")
    return clean.select("Id").join(clusters, "Id", "left").select("Id", F.coalesce("cluster_id", "Id").alias("person_id"))


def persons(clean: DataFrame, members: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per person: the latest state among its members, and the activity of all of them.

    Inputs have one row per Id.  The member delivered last is the current one;
    of several delivered together, the one with the greatest Id.
    """
    current = F.max(F.struct("delivered_at", "Id", *CURRENT)).alias("current")
    rows = clean.select("Id", "delivered_at", *CURRENT).join(members, "Id").join(activity, "Id")
    grouped = rows.groupBy("person_id").agg(F.sort_array(F.collect_list("Id")).alias("ids"), current, *(F.sum(c).alias(c) for c in ACTIVITY))
    return grouped.select("person_id", "ids", F.col("current.Id").alias("current_id"),
                          *(F.col(f"current.{c}").alias(name) for c, name in CURRENT.items()), *ACTIVITY)
