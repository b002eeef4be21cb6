"""Gold star schema: patient and date dimensions, encounter and medication facts, reports.

Dimensions carry an unknown member (key -1) so that facts never lose a row:
a fact whose patient or date cannot be resolved points at the unknown
member instead of being dropped by an inner join.  Surrogate keys are
hashes of the natural key, so facts are keyed without a lookup shuffle and
a late-arriving patient gets the same key it will always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.keys import UNKNOWN_KEY, text_surrogate_key
from vitalake.functions.parsing import date_key, parse_utc_time, utc_date, utc_year
from vitalake.functions.text import lower_trim
from vitalake.operators.versions import distinct_records

DIM_PATIENT_SCHEMA = T.StructType([
    T.StructField("patient_sk", T.LongType(), False), T.StructField("patient_id", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("marital", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("birth_date", T.DateType()), T.StructField("death_date", T.DateType()),
])

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType(), False), T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()), T.StructField("is_weekend", T.BooleanType()),
])


def _unknown(spark: SparkSession, schema: T.StructType, key: str) -> DataFrame:
    return spark.range(1).select(*[
        (F.lit(UNKNOWN_KEY).cast(f.dataType) if f.name == key else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def dim_patient(clean: DataFrame) -> DataFrame:
    """One row per clean patient with its hashed surrogate key, plus the unknown member."""
    rows = clean.select(
        text_surrogate_key("Id").alias("patient_sk"), F.col("Id").alias("patient_id"),
        F.col("GENDER").alias("gender"), F.col("MARITAL").alias("marital"), F.col("CITY").alias("city"),
        F.col("STATE").alias("state"), F.col("BIRTHDATE").alias("birth_date"), F.col("DEATHDATE").alias("death_date"),
    )
    return rows.unionByName(_unknown(clean.sparkSession, DIM_PATIENT_SCHEMA, "patient_sk"))


def dim_date(events: DataFrame, column: str = "START") -> DataFrame:
    """Every calendar day from the first to the last start of the given rows, plus the unknown member.

    The span comes from one global min/max aggregate; the days are generated
    from it, so the table grows with the calendar span, not the row count.
    """
    d = utc_date(column)
    span = events.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    dow = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    rows = days.select(
        date_key(F.col("date")).alias("date_key"), "date", F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"), F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day_of_month"), dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )
    return rows.unionByName(_unknown(events.sparkSession, DIM_DATE_SCHEMA, "date_key"))


def with_patient_key(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows whose ``patient_sk`` is the hash of any patient Id; patients without a dimension row become the unknown member.

    Facts are joined by this short key, not by the Id's text.
    """
    known = dim.where(F.col("patient_id").isNotNull()).select(F.col("patient_sk").alias("__known_sk"))
    joined = rows.join(known, rows["patient_sk"] == F.col("__known_sk"), "left")
    return joined.withColumn("patient_sk", F.coalesce("__known_sk", F.lit(UNKNOWN_KEY).cast("bigint"))).drop("__known_sk")


def encounter_rows(latest_encounters: DataFrame) -> DataFrame:
    """Encounter-grain rows whose ``patient_sk`` is the hash of the patient's Id, known or not."""
    start, stop = parse_utc_time("START"), parse_utc_time("STOP")
    minutes = ((F.unix_seconds(stop) - F.unix_seconds(start)) / F.lit(60)).cast("bigint")
    return latest_encounters.select(
        F.col("Id").alias("encounter_id"), text_surrogate_key("PATIENT").alias("patient_sk"),
        date_key(utc_date("START")).alias("date_key"),
        lower_trim("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("ORGANIZATION").alias("organization"), F.col("PAYER").alias("payer"), F.col("CODE").alias("code"),
        F.col("BASE_ENCOUNTER_COST").alias("base_cost"), F.col("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        F.col("PAYER_COVERAGE").alias("payer_coverage"), minutes.alias("duration_minutes"),
    )


def fact_encounters(latest_encounters: DataFrame, dim: DataFrame) -> DataFrame:
    """Encounter-grain fact keyed to the patient and date dimensions; orphans go to the unknown member."""
    return with_patient_key(encounter_rows(latest_encounters), dim)


def medication_records(medications: DataFrame) -> DataFrame:
    """Distinct dispensing records: medication rows ignoring their delivery lineage."""
    cols = [c for c in medications.columns if c not in ("source_file", "delivered_at")]
    return distinct_records(medications, cols)


def _record_hash(columns: list[str]) -> Column:
    """A 64-bit hash of the columns in this order, in which it matters where nulls are."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def fact_medications(medications: DataFrame, encounters: DataFrame, dim: DataFrame) -> DataFrame:
    """Dispensing-record fact keyed to patient and date, flagging records of unknown encounters.

    Only the fact's own columns are shuffled: two 64-bit hashes of the whole
    record stand for the other columns where repeated records are collapsed.
    Equal records have the same encounter, so they are collapsed where the
    join with encounters has brought them together.
    """
    record = [c for c in medications.columns if c not in ("source_file", "delivered_at")]
    m = medications.select(
        F.col("ENCOUNTER").alias("encounter_id"), text_surrogate_key("PATIENT").alias("patient_sk"),
        date_key(utc_date("START")).alias("date_key"),
        F.col("CODE").alias("code"), F.col("DISPENSES").alias("dispenses"), F.col("BASE_COST").alias("base_cost"),
        F.col("TOTALCOST").alias("total_cost"), F.col("PAYER_COVERAGE").alias("payer_coverage"),
        _record_hash(record).alias("__a"), _record_hash(record[::-1]).alias("__b"))
    known = encounters.where(F.col("Id").isNotNull()).select(F.col("Id").alias("__enc")).distinct()
    m = m.join(known.withColumn("__known", F.lit(True)), m["encounter_id"] == F.col("__enc"), "left").distinct()
    return with_patient_key(m.select(
        "encounter_id", F.coalesce("__known", F.lit(False)).alias("encounter_known"), "patient_sk", "date_key", "code",
        "dispenses", "base_cost", "total_cost", "payer_coverage"), dim)


def encounter_report(latest_encounters: DataFrame, clean: DataFrame) -> DataFrame:
    """Encounters, distinct patients and claim cost by visit year, patient gender and patient city."""
    p = clean.select(F.col("Id").alias("__pid"), F.col("GENDER").alias("gender"), F.col("CITY").alias("city"))
    e = latest_encounters.join(p, latest_encounters["PATIENT"] == F.col("__pid"), "left")
    return e.groupBy(utc_year("START").alias("year"), "gender", "city").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("PATIENT").alias("patients"),
        F.coalesce(F.sum("TOTAL_CLAIM_COST"), F.lit(0.0)).alias("total_claim_cost"),
    )


def patient_activity(clean: DataFrame, latest_encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """One row per clean patient with encounter and medication counts and costs (0 when none).

    Each child is aggregated to one row per patient before the joins, so a
    patient with many encounters and many medications never fans out.
    """
    enc = latest_encounters.groupBy(F.col("PATIENT").alias("__pe")).agg(
        F.count(F.lit(1)).alias("encounter_count"), F.sum("TOTAL_CLAIM_COST").alias("encounter_cost"))
    med = medication_records(medications).groupBy(F.col("PATIENT").alias("__pm")).agg(
        F.count(F.lit(1)).alias("medication_count"), F.sum("TOTALCOST").alias("medication_cost"))
    p = clean.select("Id")
    out = p.join(enc, p["Id"] == enc["__pe"], "left").join(med, p["Id"] == med["__pm"], "left")
    return out.select(
        "Id", F.coalesce("encounter_count", F.lit(0)).cast("bigint").alias("encounter_count"),
        F.coalesce("encounter_cost", F.lit(0.0)).alias("encounter_cost"),
        F.coalesce("medication_count", F.lit(0)).cast("bigint").alias("medication_count"),
        F.coalesce("medication_cost", F.lit(0.0)).alias("medication_cost"),
    )
