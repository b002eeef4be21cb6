"""Read-only jobs over a folder of feed tables.

Each job takes a Spark session and the folder holding the stored feed
history (``patients``, ``encounters``, ``conditions``, ``medications`` as
Parquet, each row with ``source_file`` and ``delivered_at``) and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions import privacy
from vitalake.operators import clinical, gold, integrity, profiling, violations
from vitalake.operators.cleaning import audit_counts
from vitalake.operators.cooccurrence import code_pair_counts
from vitalake.operators.development import development
from vitalake.operators.dependencies import keys_and_dependencies
from vitalake.operators.disclosure import safe_groups
from vitalake.operators.graph import identity_links
from vitalake.operators.history import DEFAULT_AS_OF, as_of, change_log, scd2_intervals
from vitalake.operators.linkage import probable_duplicates
from vitalake.operators.research import research_events
from vitalake.operators.versions import latest_per_key, records_with_copies
from vitalake.plans import inputs
from vitalake.sources.feeds import CONDITIONS, LINEAGE, PATIENTS


# -- record versions --------------------------------------------------------

def latest_patient_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of every patient Id, with no other cleaning: each record's raw state."""
    return latest_per_key(inputs.feed(spark, folder, "patients"), PATIENTS.key)


def latest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of every encounter Id: corrected re-sends replace originals."""
    return inputs.latest_encounters(spark, folder)


def latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reported version of every condition (PATIENT, CODE, START), so re-reports with a new STOP win."""
    return inputs.latest_conditions(spark, folder)


def distinct_medication_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dispensing records of the keyless medication feed, with first arrival and number of copies."""
    m = inputs.feed(spark, folder, "medications")
    cols = [c for c in m.columns if c not in ("source_file", "delivered_at")]
    return records_with_copies(m, cols).select(*cols, "first_delivered_at",
                                               F.col("copies").cast("bigint").alias("copies"))


def patients_as_of(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time travel on bronze: the latest version of every patient among deliveries that had arrived by `at`."""
    return as_of(inputs.feed(spark, folder, "patients"), PATIENTS.key, at)


def silver_conditions_as_of(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time travel over condition re-reports: every condition as silver showed it at `at`, before later reports."""
    return as_of(inputs.feed(spark, folder, "conditions"), CONDITIONS.key, at)


def patient_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each distinct state of a patient's address, marital status and death date."""
    return scd2_intervals(inputs.feed(spark, folder, "patients"))


def patient_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tracked patient attribute that changed between consecutive delivered versions."""
    return change_log(inputs.feed(spark, folder, "patients"))


# -- cleaning, privacy, sampling --------------------------------------------

def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The patient cleaning rules over the whole history: one trustworthy row per surviving patient Id."""
    return inputs.clean(spark, folder)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering and leaving each patient cleaning step, counted exactly in one aggregation."""
    return audit_counts(inputs.feed(spark, folder, "patients"))


def mask_patient_identifiers(spark: SparkSession, folder: str, salt: str = "vitalake") -> DataFrame:
    """Patient rows with identifiers masked instead of dropped: partial SSN, redacted licence, salted passport hash."""
    p = inputs.feed(spark, folder, "patients")
    return p.withColumns({
        "SSN": privacy.keep_last_four("SSN"), "DRIVERS": privacy.redact("DRIVERS"),
        "PASSPORT": privacy.salted_sha256("PASSPORT", salt)})


def sample_patients_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """A stable ten-percent sample by hashed Id that keeps every version of a chosen patient together."""
    return profiling.sample_by_key(inputs.feed(spark, folder, "patients"))


# -- profiling and quality --------------------------------------------------

def profile_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patient profile as (check, column, value) counts: volume, duplicates, nulls, rule violations."""
    return profiling.patient_profile(inputs.feed(spark, folder, "patients"))


def profile_patients_sampled(spark: SparkSession, folder: str, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    """The patient profile on a Bernoulli row sample, a cheaper read that trades accuracy for speed."""
    return profiling.patient_profile(profiling.sample_rows(inputs.feed(spark, folder, "patients"), fraction, seed))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null map of every column of every raw feed, with each table's row count."""
    return profiling.null_counts(inputs.all_feeds(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Typed count, mean, stddev, min, exact quartiles and max of every numeric measure of the feeds."""
    return profiling.numeric_summary(inputs.all_feeds(spark, folder, ("patients", "encounters", "medications")))


def text_date_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null counts, text lengths and valid date ranges of every text column, without personal values."""
    return profiling.text_date_summary(inputs.all_feeds(spark, folder))


def category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw GENDER and MARITAL value with its frequency, exposing case, padding and null variants."""
    return profiling.category_values(inputs.feed(spark, folder, "patients"))


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Null, valid and unparsable counts of every business date and time column of the feeds."""
    return profiling.date_parse_failures(inputs.all_feeds(spark, folder))


def key_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys, null keys, repeated keys and exact repeats per feed: the duplicate check."""
    return profiling.key_duplicate_summary(inputs.all_feeds(spark, folder))


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and HyperLogLog distinct-key estimates per feed, the cheap duplicate check for huge feeds."""
    return profiling.approx_key_cardinality(inputs.all_feeds(spark, folder))


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file of every feed with its record count and repeated records."""
    return profiling.delivery_manifest(inputs.all_feeds(spark, folder))


def padded_city_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows whose CITY starts or ends with a space."""
    return violations.padded_city_rows(inputs.feed(spark, folder, "patients"))


def death_before_birth_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows whose valid death date is strictly before their valid birth date."""
    return violations.death_before_birth_rows(inputs.feed(spark, folder, "patients"))


def bad_id_length_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows whose Id is not 36 characters long, with the length found."""
    return violations.bad_id_length_rows(inputs.feed(spark, folder, "patients"))


def ghost_patient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Empty ghost patient rows with no Id, birth date or gender."""
    return violations.ghost_rows(inputs.feed(spark, folder, "patients"))


def ssn_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-null SSN with its well-formed value, or an empty string where it is malformed."""
    return violations.ssn_extract(inputs.feed(spark, folder, "patients"))


def ssn_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows whose non-null SSN is not shaped ddd-dd-dddd (the SSN itself is not output)."""
    return violations.ssn_format_violations(inputs.feed(spark, folder, "patients"))


def encounter_time_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Latest encounters with an unparsable start or stop time, or a stop before the start."""
    return integrity.encounter_time_violations(inputs.latest_encounters(spark, folder))


def orphan_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Latest encounters whose patient appears in no patient delivery."""
    return integrity.orphan_encounters(inputs.latest_encounters(spark, folder), inputs.feed(spark, folder, "patients"))


def orphan_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Medication rows whose encounter appears in no encounter delivery."""
    return integrity.orphan_medications(inputs.feed(spark, folder, "medications"),
                                        inputs.feed(spark, folder, "encounters"))


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """For each reference between feeds, child rows, orphan rows and distinct orphan values."""
    return integrity.referential_integrity(inputs.all_feeds(spark, folder))


def encounter_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per encounter delivery: dated rows, rows arriving over 62 days after the visit, and the largest lag."""
    return integrity.encounter_arrival_lag(inputs.feed(spark, folder, "encounters"))


# -- gold -------------------------------------------------------------------

def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Gold patient dimension: clean patients with stable hashed surrogate keys, plus the unknown member."""
    return gold.dim_patient(inputs.clean(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Gold calendar dimension over every day from the first to the last encounter start, plus the unknown member."""
    return gold.dim_date(inputs.feed(spark, folder, "encounters"))


def fact_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Gold encounter fact keyed to the patient and date dimensions; orphans map to the unknown member."""
    return gold.fact_encounters(inputs.latest_encounters(spark, folder), gold.dim_patient(inputs.clean(spark, folder)))


def fact_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Gold dispensing fact keyed to patient and date, flagging records whose encounter is unknown."""
    return gold.fact_medications(inputs.feed(spark, folder, "medications"), inputs.feed(spark, folder, "encounters"),
                                 gold.dim_patient(inputs.clean(spark, folder)))


def gold_encounter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, distinct patients and claim cost by visit year, patient gender and patient city."""
    return gold.encounter_report(inputs.latest_encounters(spark, folder), inputs.clean(spark, folder))


def patient_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean patient with encounter and medication counts and costs, zero where none."""
    return gold.patient_activity(inputs.clean(spark, folder), inputs.latest_encounters(spark, folder),
                                 inputs.feed(spark, folder, "medications"))


# -- clinical analytics -----------------------------------------------------

def claim_development_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Claim cost of each service month as known at the end of every later month, and its share of the latest figure."""
    grown = development(inputs.feed(spark, folder, "encounters"), "Id", "START", "TOTAL_CLAIM_COST")
    return grown.withColumnsRenamed({"records": "encounters", "total": "total_claim_cost"})


def privacy_safe_activity_report(spark: SparkSession, folder: str, k: int = 11) -> DataFrame:
    """Activity by birth decade, gender and state, in groups of at least `k` patients."""
    clean = inputs.clean(spark, folder)
    activity = gold.patient_activity(clean, inputs.latest_encounters(spark, folder), inputs.feed(spark, folder, "medications"))
    decade = (F.floor(F.year("BIRTHDATE") / 10) * 10).cast("int")
    rows = clean.select("Id", decade.alias("birth_decade"), F.col("GENDER").alias("gender"), F.col("STATE").alias("state")).join(
        activity.withColumnsRenamed({"encounter_count": "encounters", "medication_count": "medications"}), "Id")
    levels = (("birth_decade", "gender", "state"), ("birth_decade", "gender"), ())
    sums = ("encounters", "encounter_cost", "medications", "medication_cost")
    return safe_groups(rows, levels, sums, k).withColumnRenamed("persons", "patients")


def encounters_by_month_class(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly encounter volume, distinct patients and claim cost per normalized encounter class."""
    return clinical.encounters_by_month_class(inputs.latest_encounters(spark, folder))


def payer_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claim cost and payer coverage per payer, with the covered share."""
    return clinical.payer_coverage(inputs.latest_encounters(spark, folder))


def organization_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients, first and last visit and claim cost per organization."""
    return clinical.organization_activity(inputs.latest_encounters(spark, folder))


def approx_distinct_patients_per_org(spark: SparkSession, folder: str) -> DataFrame:
    """Exact encounters and a HyperLogLog estimate of distinct patients per organization."""
    return clinical.approx_patients_per_org(inputs.latest_encounters(spark, folder))


def approx_claim_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of claim cost per encounter class."""
    return clinical.claim_cost_quantiles(inputs.latest_encounters(spark, folder))


def encounter_cost_per_patient_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly encounter count, claim cost and out-of-pocket amount per patient."""
    return clinical.cost_per_patient_year(inputs.latest_encounters(spark, folder))


def inpatient_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient stays, mean and longest length of stay in days per organization."""
    return clinical.inpatient_length_of_stay(inputs.latest_encounters(spark, folder))


def readmissions_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Each inpatient stay with the patient's next inpatient admission and whether it came within 30 days."""
    return clinical.readmissions(inputs.latest_encounters(spark, folder))


def readmission_rate_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Index inpatient stays, 30-day readmissions and the readmission rate per organization."""
    return clinical.readmission_rate_by_organization(inputs.latest_encounters(spark, folder))


def condition_duration_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Active and resolved conditions per code, with mean and longest duration of resolved ones."""
    return clinical.condition_duration_by_code(inputs.latest_conditions(spark, folder))


def encounter_class_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw encounter class spelling with its normalized class and row count."""
    return clinical.encounter_class_variants(inputs.feed(spark, folder, "encounters"))


def active_conditions_on_date(spark: SparkSession, folder: str, on_date: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Conditions and distinct patients per code active on `on_date`."""
    return clinical.active_conditions(inputs.latest_conditions(spark, folder), on_date)


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patients per condition code and their share of all patients with a condition."""
    return clinical.condition_prevalence(inputs.latest_conditions(spark, folder))


def comorbidity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patients holding both codes, for every pair of condition codes held together."""
    return code_pair_counts(inputs.latest_conditions(spark, folder))


def patient_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean patients by gender and age band, with how many are deceased."""
    return clinical.age_distribution(inputs.clean(spark, folder))


def mortality_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per year and gender among clean patients, with the mean age at death."""
    return clinical.mortality_by_year(inputs.clean(spark, folder))


def medication_cost_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensing records, patients, dispenses, cost and coverage per medication code."""
    return clinical.medication_cost_by_code(inputs.med_records(spark, folder))


def top_medications_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The ten medication codes with the highest total dispensing cost, ranked."""
    return clinical.top_by_cost(inputs.med_records(spark, folder))


def polypharmacy_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients who at some instant had five or more different drugs active, with when it first happened."""
    return clinical.polypharmacy(inputs.med_records(spark, folder))


def patient_identity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of patient records with different Ids that share an SSN, licence or passport, transitively."""
    return identity_links(latest_patient_versions(spark, folder))



def link_probable_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of clean patients that are probably one person although no identifier matches."""
    return probable_duplicates(inputs.clean(spark, folder))


def discover_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal keys of the feeds delivered without an identifier, and the columns that merely follow from others."""
    found = [keys_and_dependencies(inputs.feed(spark, folder, name).drop(*LINEAGE)).select(F.lit(name).alias("dataset"), "*")
             for name in ("conditions", "medications")]
    return found[0].unionByName(found[1])


def research_event_history(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Encounters, conditions and medications per pseudonymous patient, with day numbers instead of dates.

    Releases made with the same `secret` can be linked.  Without one, a random
    secret is used once and forgotten.
    """
    return research_events(inputs.clean(spark, folder), inputs.latest_encounters(spark, folder), inputs.latest_conditions(spark, folder),
                           inputs.med_records(spark, folder), secret or token_hex(32))
