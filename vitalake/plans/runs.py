"""Writing jobs over a folder of feed tables, each in a lake folder of its own.

Each job takes the session and the feed folder (see `vitalake.plans.jobs`),
writes its tables under `lake_root` and returns what it wrote, read back.
When `lake_root` is not given, a fresh folder is made under the session's
shared checkpoint folder (``spark.checkpoint.dir``), so that every run
starts from absent silver and gold tables and executors on any host see
the same files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.operators.cleaning import clean_patients
from vitalake.operators.gold import patient_activity
from vitalake.operators.graph import identity_links
from vitalake.operators.persons import person_members, persons
from vitalake.operators.versions import latest_per_key
from vitalake.operators.violations import split_quarantine
from vitalake.plans import feed_profiles, inputs
from vitalake.plans import gold as gold_plan
from vitalake.plans.lineage import stamp_load_time, utc
from vitalake.plans.silver import ENTITIES, curate_incremental, curate_silver, split_initial, upsert_batches, write_silver
from vitalake.plans.storage import Lake
from vitalake.session import ensure_checkpoint_dir, saved
from vitalake.sources.feeds import CONDITIONS, PATIENTS
from vitalake.sources.files import read_table

INITIAL_EXTRACT = "{feed}_2024-01.csv"


def fresh_lake(spark: SparkSession) -> str:
    """A new, empty lake folder under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/lake-{uuid.uuid4().hex}"


def curate_silver_patients(spark: SparkSession, folder: str, lake_root: str | None = None,
                           at: dt.datetime | None = None) -> DataFrame:
    """First curation run: clean the whole patient history and create silver_patients."""
    return _curate_patients(spark, inputs.feed(spark, folder, "patients"), lake_root, at)


def curate_patient_table(spark: SparkSession, table: str, lake_root: str | None = None,
                         at: dt.datetime | None = None) -> DataFrame:
    """The same curation for a patient history that the catalog names, such as a registered bronze table."""
    return _curate_patients(spark, read_table(spark, table), lake_root, at)


def _curate_patients(spark, history, lake_root, at):
    lake_root = lake_root or fresh_lake(spark)
    status = curate_silver(spark, {"patients": history}, lake_root, at,
                           {"patients": ENTITIES["patients"]}).first()
    if status["status"] == "failed":
        raise RuntimeError(f"silver_patients was not curated: {status['error']}")
    return Lake(spark, lake_root).read("silver_patients")


def curate_silver_entities(spark: SparkSession, folder: str, lake_root: str | None = None,
                           at: dt.datetime | None = None) -> DataFrame:
    """First curation of all four entities; one status row per entity."""
    status = curate_silver(spark, inputs.all_feeds(spark, folder), lake_root or fresh_lake(spark), at)
    return status.select("dataset", "status", "rows_in_silver")


def _incremental(spark, folder, feed, lake_root, max_deliveries):
    """Create the silver table from the first delivery, the full extract, then resume and upsert the others."""
    lake_root, entity, history = lake_root or fresh_lake(spark), ENTITIES[feed], inputs.feed(spark, folder, feed)
    if not Lake(spark, lake_root).exists(entity.table):
        created = curate_incremental(spark, history, lake_root, entity, max_deliveries=1)
        if max_deliveries is not None:
            max_deliveries -= 1
            if max_deliveries <= 0:
                return created
    return curate_incremental(spark, history, lake_root, entity, max_deliveries)


def curate_silver_incremental(spark: SparkSession, folder: str, lake_root: str | None = None,
                              max_deliveries: int | None = None) -> DataFrame:
    """Apply patient deliveries in arrival order into silver_patients, resuming after a stop."""
    return _incremental(spark, folder, "patients", lake_root, max_deliveries)


def curate_silver_encounters_incremental(spark: SparkSession, folder: str, lake_root: str | None = None,
                                         max_deliveries: int | None = None) -> DataFrame:
    """Apply encounter deliveries in arrival order into silver_encounters by Id."""
    return _incremental(spark, folder, "encounters", lake_root, max_deliveries)


def curate_silver_conditions_incremental(spark: SparkSession, folder: str, lake_root: str | None = None,
                                         max_deliveries: int | None = None) -> DataFrame:
    """Apply condition deliveries in arrival order into silver_conditions by composite key."""
    return _incremental(spark, folder, "conditions", lake_root, max_deliveries)


def upsert_patient_deliveries(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Silver built from the initial extract, then every later delivery upserted as one cleaned batch."""
    first, later = split_initial(inputs.feed(spark, folder, "patients"), INITIAL_EXTRACT.format(feed="patients"))
    return upsert_batches(spark, clean_patients(first), clean_patients(later), PATIENTS.key,
                          lake_root or fresh_lake(spark), "silver_patients")


def upsert_conditions(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Condition table from the initial extract, with later re-reports upserted by the composite key."""
    first, later = split_initial(inputs.feed(spark, folder, "conditions"), INITIAL_EXTRACT.format(feed="conditions"))
    return upsert_batches(spark, latest_per_key(first, CONDITIONS.key), latest_per_key(later, CONDITIONS.key),
                          CONDITIONS.key, lake_root or fresh_lake(spark), "silver_conditions")


def silver_medications_append(spark: SparkSession, folder: str, lake_root: str | None = None,
                              at1: dt.datetime | None = None, at2: dt.datetime | None = None) -> DataFrame:
    """Two successive curation runs of the keyless medication feed: every row appended each time."""
    lake = Lake(spark, lake_root or fresh_lake(spark))
    at1 = utc(at1)
    at2 = utc(at2) if at2 is not None else at1 + dt.timedelta(hours=1)
    meds = inputs.feed(spark, folder, "medications")
    for at in (at1, at2):
        write_silver(lake, "silver_medications", stamp_load_time(meds, at), ())
    return lake.read("silver_medications")


def patient_rule_violations(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Quarantine patient rows breaking a quality rule, written apart from the rows that pass.

    One pass flags every row with the sorted names of the rules it breaks;
    flagged rows go to ``quarantine_patients`` (with their reasons, so a
    steward can fix and replay them) and the others to
    ``screened_patients``.  Returns the quarantine list.
    """
    lake = Lake(spark, lake_root or fresh_lake(spark))
    passed, held = split_quarantine(inputs.feed(spark, folder, "patients"))
    lake.publish(held, "quarantine_patients")
    lake.publish(passed, "screened_patients")
    return lake.read("quarantine_patients").select("Id", "source_file", "delivered_at", "reasons")


def quarantine_patients(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """The same screening; returns the quarantined rows whole, as a steward gets them to fix."""
    lake_root = lake_root or fresh_lake(spark)
    patient_rule_violations(spark, folder, lake_root)
    return Lake(spark, lake_root).read("quarantine_patients")


def replay_quarantined(spark: SparkSession, lake_root: str, fixed: DataFrame) -> DataFrame:
    """Screen quarantined rows again after a steward worked on them; returns those still held.

    `fixed` replaces the whole quarantine table: rows that now break no rule
    join the screened ones, the others stay with their present reasons.
    """
    lake = Lake(spark, lake_root)
    passed, held = split_quarantine(saved(fixed.drop("reasons")))
    lake.publish(lake.read("screened_patients").unionByName(passed), "screened_patients")
    lake.publish(held, "quarantine_patients")
    return lake.read("quarantine_patients")


def merge_duplicate_patients(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """The patient master: one row per real person, with the activity of all Ids the person is registered under.

    Also writes ``patient_persons``, which leads from every clean Id to its person.
    """
    lake, history = Lake(spark, lake_root or fresh_lake(spark)), inputs.feed(spark, folder, "patients")
    clean = saved(clean_patients(history))
    lake.publish(person_members(clean, identity_links(latest_per_key(history, PATIENTS.key))), "patient_persons")
    activity = patient_activity(clean, inputs.latest_encounters(spark, folder), inputs.feed(spark, folder, "medications"))
    lake.publish(persons(clean, lake.read("patient_persons"), activity), "persons")
    return lake.read("persons")


def build_gold_star(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Write the gold star schema (two dimensions, two facts); one row count per table."""
    return gold_plan.build_star(spark, inputs.feed(spark, folder, "patients"), inputs.feed(spark, folder, "encounters"),
                                inputs.feed(spark, folder, "medications"), lake_root or fresh_lake(spark))


def refresh_fact_encounters(spark: SparkSession, folder: str, lake_root: str | None = None,
                            runs: int = 4) -> DataFrame:
    """Refresh the encounter fact in `runs` successive runs over the arriving deliveries, then once more."""
    lake_root = lake_root or fresh_lake(spark)
    p, e = inputs.feed(spark, folder, "patients"), inputs.feed(spark, folder, "encounters")
    arrivals = p.select("delivered_at").union(e.select("delivered_at")).where("delivered_at is not null").distinct()
    # one row per arrival of a file, so a single task can number them
    parts = arrivals.withColumn("run", F.ntile(runs).over(Window.orderBy("delivered_at")))
    ends = parts.groupBy("run").agg(F.max(F.unix_micros("delivered_at")).alias("us")).orderBy("run").collect()
    for end in ends:
        gold_plan.refresh_fact(spark, p, e, lake_root, dt.datetime.fromtimestamp(end["us"] / 1e6, dt.timezone.utc))
    return gold_plan.refresh_fact(spark, p, e, lake_root).select(
        "encounter_id", "patient_sk", "date_key", "encounter_class", "organization", "payer", "code",
        "base_cost", "total_claim_cost", "payer_coverage", "duration_minutes")


def update_feed_profile(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Add the loads that the stored feed profiles lack; returns the profile of every column as of each load date."""
    lake = Lake(spark, lake_root or fresh_lake(spark))
    feed_profiles.add_loads(lake, inputs.all_feeds(spark, folder))
    return feed_profiles.profiles_to_date(lake.read(feed_profiles.TABLE))
