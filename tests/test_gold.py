"""Laws of the gold star: row counts, resolvable keys, stable surrogate keys, refresh equals rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import  when
from vitalake.operators.gold import dim_patient, fact_medications
from vitalake.operators.cleaning import clean_patients
from vitalake.plans import jobs, runs
from vitalake.plans.gold import refresh_fact
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import MEDICATIONS, load_feed


def test_refresh_equals_full_build(spark, sf001, tmp_path):
    refreshed = runs.refresh_fact_encounters(spark, sf001, str(tmp_path / "lake"), runs=5)
    full = jobs.fact_encounters(spark, sf001)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_star_keys_resolve_and_counts_hold(spark, sf001, tmp_path):
    root = str(tmp_path / "star")
    counts = {r["table_name"]: r["rows"] for r in runs.build_gold_star(spark, sf001, root).collect()}
    lake = Lake(spark, root)
    dim_p, dim_d = lake.read("dim_patient"), lake.read("dim_date")
    for fact in ("fact_encounters", "fact_medications"):
        f = lake.read(fact)
        assert f.join(dim_p, "patient_sk", "left_anti").count() == 0
        assert f.join(dim_d, "date_key", "left_anti").count() == 0
    assert counts["dim_patient"] == jobs.clean_patients(spark, sf001).count() + 1
    assert counts["fact_encounters"] == jobs.latest_encounters(spark, sf001).count()


def test_surrogate_keys_are_unique_and_stable(spark, sf001, tiny):
    a = jobs.dim_patient(spark, sf001)
    assert a.select("patient_sk").distinct().count() == a.count()
    assert a.where((F.col("patient_sk") == -1) != F.col("patient_id").isNull()).count() == 0
    b = jobs.dim_patient(spark, tiny)
    same = a.join(b, "patient_id").where(a["patient_sk"] != b["patient_sk"])
    assert same.count() == 0


def test_fact_sums_equal_latest_versions(spark, sf001):
    f = jobs.fact_encounters(spark, sf001).agg(F.sum("total_claim_cost")).first()[0]
    e = jobs.latest_encounters(spark, sf001).agg(F.sum("TOTAL_CLAIM_COST")).first()[0]
    assert abs(f - e) < 1e-6 * abs(e)


def test_star_shuffles_only_what_the_medication_fact_shows(spark, sf001):
    feeds = {name: load_feed(spark, sf001, name) for name in ("patients", "encounters", "medications")}
    fact = fact_medications(feeds["medications"], feeds["encounters"], dim_patient(clean_patients(feeds["patients"])))
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [encounter_id" in line]
    assert grouped and not any("DESCRIPTION#" in line or "PATIENT#" in line for line in grouped)


def test_medication_records_that_differ_outside_the_fact_stay_apart(spark):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MEDICATIONS.schema.fields)
    one = ("2020-01-01T00:00:00Z", None, "p", "payer", "e", 1, "a", 1.0, 0.0, 1, 1.0, None, "x")
    rows = [one, one, (*one[:6], "b", *one[7:]), (*one[:1], "payer", "p", None, *one[4:])]
    meds = spark.createDataFrame(rows, columns)
    none = spark.createDataFrame([], "patient_id string, patient_sk long")
    fact = fact_medications(meds, spark.createDataFrame([("e",)], "Id string"), none).collect()
    assert len(fact) == 3
    assert {(r["encounter_id"], r["encounter_known"], r["patient_sk"], r["date_key"]) for r in fact} == {("e", True, -1, 20200101)}
