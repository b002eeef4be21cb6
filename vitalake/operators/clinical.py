"""Clinical analytics over curated records.

Inputs are the latest versions of encounters and conditions, distinct
medication records and clean patients (see `vitalake.plans.jobs` for how
each is derived from raw feeds).  Aggregations are grouped with map-side
partial aggregation; distinct counts and sketches are mergeable, so a hot
key (an organization holding a tenth of all visits, a drug code holding a
tenth of all dispenses) is reduced on every map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.parsing import parse_date, parse_utc_time, utc_date, utc_year
from vitalake.functions.text import lower_trim
from vitalake.operators.quantiles import approx_quantiles
from vitalake.operators.sweeps import first_after, month_bucket, running_sum

DAY_SECONDS = 86_400
AGE_REFERENCE = dt.date(2024, 12, 31)
# Age bands of the age distribution report: (label, lowest age, highest age), open-ended last.
AGE_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65-79", 65, 79),
             ("80+", 80, None)]


def _cost(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def encounters_by_month_class(enc: DataFrame) -> DataFrame:
    """Encounters, distinct patients and claim cost per UTC start month and normalized class."""
    month = F.trunc(utc_date("START"), "month")
    return enc.groupBy(month.alias("month"), lower_trim("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("PATIENT").alias("patients"),
        _cost("TOTAL_CLAIM_COST").alias("total_claim_cost"))


def payer_coverage(enc: DataFrame) -> DataFrame:
    """Encounters, claim cost and coverage per payer (costs only where both are known), with the covered share."""
    both = F.col("TOTAL_CLAIM_COST").isNotNull() & F.col("PAYER_COVERAGE").isNotNull()
    out = enc.groupBy(F.col("PAYER").alias("payer")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.coalesce(F.sum(F.when(both, F.col("TOTAL_CLAIM_COST"))), F.lit(0.0)).alias("total_claim_cost"),
        F.coalesce(F.sum(F.when(both, F.col("PAYER_COVERAGE"))), F.lit(0.0)).alias("payer_coverage"))
    return out.withColumn("coverage_ratio", F.when(F.col("total_claim_cost") != 0,
                                                   F.col("payer_coverage") / F.col("total_claim_cost")))


def organization_activity(enc: DataFrame) -> DataFrame:
    """Encounters, distinct patients, first and last parsable start and claim cost per organization."""
    start = parse_utc_time("START")
    return enc.groupBy(F.col("ORGANIZATION").alias("organization")).agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("PATIENT").alias("patients"),
        F.min(start).alias("first_start"), F.max(start).alias("last_start"),
        _cost("TOTAL_CLAIM_COST").alias("total_claim_cost"))


def approx_patients_per_org(enc: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact encounters and a mergeable HyperLogLog estimate of distinct patients per organization."""
    return enc.groupBy(F.col("ORGANIZATION").alias("organization")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.approx_count_distinct("PATIENT", rsd).cast("bigint").alias("patients_approx"))


def claim_cost_quantiles(enc: DataFrame) -> DataFrame:
    """Sketch quantiles (median, 90th, 99th percentile) of claim cost per normalized encounter class."""
    e = enc.select(lower_trim("ENCOUNTERCLASS").alias("encounter_class"), "TOTAL_CLAIM_COST")
    q = approx_quantiles(e, ["encounter_class"], "TOTAL_CLAIM_COST", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("encounter_class", F.col("n").cast("bigint").alias("n"), "p50", "p90", "p99")


def cost_per_patient_year(enc: DataFrame) -> DataFrame:
    """Encounters, claim cost and out-of-pocket amount per patient and UTC start year."""
    both = F.col("TOTAL_CLAIM_COST").isNotNull() & F.col("PAYER_COVERAGE").isNotNull()
    return enc.groupBy("PATIENT", utc_year("START").alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"), _cost("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        F.coalesce(F.sum(F.when(both, F.col("TOTAL_CLAIM_COST") - F.col("PAYER_COVERAGE"))),
                   F.lit(0.0)).alias("out_of_pocket"))


def _inpatient(enc: DataFrame) -> DataFrame:
    return enc.where(lower_trim("ENCOUNTERCLASS") == F.lit("inpatient"))


def inpatient_length_of_stay(enc: DataFrame) -> DataFrame:
    """Inpatient stays with valid, ordered start and stop per organization, with mean and longest stay."""
    start, stop = parse_utc_time("START"), parse_utc_time("STOP")
    stays = _inpatient(enc).where(start.isNotNull() & stop.isNotNull() & (stop >= start))
    los = (F.unix_seconds(stop) - F.unix_seconds(start)) / F.lit(DAY_SECONDS)
    return stays.groupBy(F.col("ORGANIZATION").alias("organization")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg(los).alias("mean_los_days"), F.max(los).alias("max_los_days"))


def readmissions(enc: DataFrame, window_days: int = 30) -> DataFrame:
    """Each inpatient stay with the next inpatient admission of the patient strictly after its discharge.

    The next admission is found by `first_after`, bucketed by month, so a
    patient id shared by a very large number of stays (a placeholder id in
    dirty data, say) is still spread over many tasks.  Only inpatient visits
    enter the search, a small share of all encounters.
    """
    inp = _inpatient(enc).select("Id", "PATIENT", parse_utc_time("START").alias("__s"),
                                 parse_utc_time("STOP").alias("__e"))
    stays = inp.where(F.col("__s").isNotNull() & F.col("__e").isNotNull()).select(
        "Id", "PATIENT", F.col("__e").alias("__t"))
    adms = inp.where(F.col("__s").isNotNull()).select("PATIENT", F.col("__s").alias("__t"))
    line = first_after(stays, adms, ["PATIENT"], "__t", "__next")
    gap = F.unix_seconds(F.col("__next")) - F.unix_seconds(F.col("__t"))
    return line.select(
        "Id", "PATIENT", F.col("__t").alias("STOP"), (gap / F.lit(DAY_SECONDS)).cast("bigint").alias("days_to_readmission"),
        (F.col("__next").isNotNull() & (gap <= F.lit(window_days * DAY_SECONDS))).alias("readmitted"))


def readmission_rate_by_organization(enc: DataFrame, window_days: int = 30) -> DataFrame:
    """Per organization of the index stay: inpatient stays, stays readmitted within the window, and the rate."""
    stays = readmissions(enc, window_days).join(
        enc.select("Id", F.col("ORGANIZATION").alias("organization")), "Id")
    return stays.groupBy("organization").agg(
        F.count(F.lit(1)).alias("index_stays"), F.count_if("readmitted").alias("readmitted_stays")).withColumn(
        "readmission_rate", F.col("readmitted_stays") / F.col("index_stays"))


def condition_duration_by_code(cond: DataFrame) -> DataFrame:
    """Per condition code: active and resolved conditions, and the mean and longest duration of resolved ones.

    A condition is resolved when START and STOP are valid dates with STOP not
    before START; it is active when STOP is null.  Durations are in days.
    """
    start, stop = parse_date("START"), parse_date("STOP")
    resolved = start.isNotNull() & stop.isNotNull() & (stop >= start)
    days = F.when(resolved, F.datediff(stop, start))
    return cond.groupBy(F.col("CODE").alias("code")).agg(
        F.count_if(F.col("STOP").isNull()).alias("active"), F.count_if(resolved).alias("resolved"),
        F.avg(days).alias("mean_days"), F.max(days).cast("bigint").alias("max_days"))


def encounter_class_variants(encounters: DataFrame) -> DataFrame:
    """Every raw encounter class spelling with its normalized class and row count (nulls as their own value)."""
    return encounters.groupBy(F.col("ENCOUNTERCLASS").alias("raw_class")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_class", lower_trim("raw_class").alias("encounter_class"), "rows")


def active_conditions(cond: DataFrame, on_date: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Conditions and distinct patients per code active on `on_date` (started, not yet stopped)."""
    on = F.lit(on_date)
    start, stop = parse_date("START"), parse_date("STOP")
    active = start.isNotNull() & (start <= on) & (stop.isNull() | (stop > on))
    return cond.where(active).groupBy(F.col("CODE").alias("code")).agg(
        F.count(F.lit(1)).alias("conditions"), F.count_distinct("PATIENT").alias("patients"))


def condition_prevalence(cond: DataFrame) -> DataFrame:
    """Distinct patients per code and their share of all patients with any condition.

    A rollup computes the per-code counts and the overall distinct patient
    count in the same aggregation; the total is then spread over the small
    per-code result.
    """
    g = cond.rollup("CODE").agg(F.count_distinct("PATIENT").alias("patients"), F.grouping("CODE").alias("__total"))
    everyone = F.max(F.when(F.col("__total") == 1, F.col("patients"))).over(Window.partitionBy())
    return g.withColumn("__all", everyone).where(F.col("__total") == 0).select(
        F.col("CODE").alias("code"), "patients", (F.col("patients") / F.col("__all")).alias("prevalence"))


def age_distribution(clean: DataFrame, reference: dt.date = AGE_REFERENCE) -> DataFrame:
    """Clean patients by gender and age band (age at death, else at `reference`), with the deceased count."""
    ref = F.coalesce(F.col("DEATHDATE"), F.lit(reference))
    b = F.col("BIRTHDATE")
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(b) * 100 + F.dayofmonth(b))
    age = F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return clean.groupBy(F.col("GENDER").alias("gender"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("DEATHDATE").isNotNull()).alias("deceased"))


def mortality_by_year(clean: DataFrame) -> DataFrame:
    """Deaths per death year and gender, with the mean age at death in years."""
    dead = clean.where(F.col("DEATHDATE").isNotNull())
    return dead.groupBy(F.year("DEATHDATE").cast("int").alias("death_year"), F.col("GENDER").alias("gender")).agg(
        F.count(F.lit(1)).alias("deaths"),
        F.avg(F.datediff("DEATHDATE", "BIRTHDATE") / F.lit(365.25)).alias("mean_age_years"))


def top_by_cost(records: DataFrame, n: int = 10) -> DataFrame:
    """The `n` codes with the greatest total cost, ties to the smaller code, ranked from 1.

    Codes are aggregated first, so the ranking works on one row per code;
    a global `limit` after the sort keeps only `n` rows per task (top-k).
    """
    per = records.groupBy(F.col("CODE").alias("code")).agg(
        _cost("TOTALCOST").alias("total_cost"), F.count(F.lit(1)).alias("records"))
    top = per.orderBy(F.col("total_cost").desc(), F.col("code").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_cost").desc(), F.col("code").asc()))
    return top.select(rank.cast("int").alias("rank"), "code", "total_cost", "records")


def medication_cost_by_code(records: DataFrame) -> DataFrame:
    """Records, distinct patients, dispenses, cost and coverage per medication code."""
    return records.groupBy(F.col("CODE").alias("code")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("PATIENT").alias("patients"),
        F.sum("DISPENSES").cast("bigint").alias("dispenses"), _cost("TOTALCOST").alias("total_cost"),
        _cost("PAYER_COVERAGE").alias("payer_coverage"))


def polypharmacy(records: DataFrame, threshold: int = 5) -> DataFrame:
    """Patients who at some instant had `threshold` or more distinct drug codes active.

    A record covers ``[START, STOP)``; an open or unparsable STOP never ends.
    First a running count per (patient, code) turns overlapping records of
    one drug into on/off transitions of that drug; then a running sum of the
    transitions per patient gives the number of distinct drugs active after
    each event.  At equal instants endings sort before beginnings (the
    intervals are half-open).  Both running sums are bucketed by month so a
    patient with a very long history is spread over many tasks.
    """
    s, e = parse_utc_time("START"), parse_utc_time("STOP")
    r = records.select("PATIENT", "CODE", s.alias("__s"), e.alias("__e")).where(F.col("__s").isNotNull())
    r = r.where(F.col("__e").isNull() | (F.col("__e") > F.col("__s")))
    events = F.array(F.struct(F.col("__s").alias("t"), F.lit(1).alias("d")),
                     F.struct(F.col("__e").alias("t"), F.lit(-1).alias("d")))
    ev = r.select("PATIENT", "CODE", F.inline(events)).where(F.col("t").isNotNull())
    ev = running_sum(ev, ["PATIENT", "CODE"], [F.col("t"), F.col("d")], "d", month_bucket(F.col("t")), "per_code")
    flips = ev.where(((F.col("d") == 1) & (F.col("per_code") == 1)) | ((F.col("d") == -1) & (F.col("per_code") == 0)))
    flips = flips.select("PATIENT", "t", "d")
    active = running_sum(flips, ["PATIENT"], [F.col("t"), F.col("d")], "d", month_bucket(F.col("t")), "active")
    best = active.groupBy("PATIENT").agg(F.max(F.struct(F.col("active"), (-F.unix_micros("t")).alias("nt"))).alias("b"))
    return best.where(F.col("b.active") >= threshold).select(
        "PATIENT", F.col("b.active").cast("bigint").alias("max_concurrent"),
        F.timestamp_micros(-F.col("b.nt")).alias("first_reached"))
