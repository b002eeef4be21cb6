"""Jobs without a reference statement, checked against exact or brute-force results on the tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from vitalake.plans import jobs, runs
from vitalake.plans.storage import Lake


def test_approx_distinct_patients_within_bounds(spark, sf001):
    enc = jobs.latest_encounters(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in enc.groupBy("ORGANIZATION").agg(
        F.count(F.lit(1)), F.count_distinct("PATIENT")).collect()}
    got = {r["organization"]: (r["encounters"], r["patients_approx"])
           for r in jobs.approx_distinct_patients_per_org(spark, sf001).collect()}
    assert set(got) == set(exact)
    for org, (n, e) in exact.items():
        assert got[org][0] == n and abs(got[org][1] - e) <= max(0.15 * e, 2)


def test_approx_key_cardinality_within_bounds(spark, sf001):
    exact = {r["dataset"]: (r["rows"], r["distinct_keys"]) for r in jobs.key_duplicate_summary(spark, sf001).collect()}
    for r in jobs.approx_key_cardinality(spark, sf001).collect():
        rows, e = exact[r["dataset"]]
        assert r["rows"] == rows and abs(r["distinct_keys_approx"] - e) <= max(0.05 * e, 2)


def test_approx_quantiles_rank_error(spark, sf001):
    enc = jobs.latest_encounters(spark, sf001).select(
        F.btrim(F.lower("ENCOUNTERCLASS"), F.lit(" ")).alias("c"), "TOTAL_CLAIM_COST").collect()
    values = defaultdict(list)
    for c, v in enc:
        if v is not None:
            values[c].append(v)
    for r in jobs.approx_claim_cost_quantiles(spark, sf001).collect():
        vals = sorted(values[r["encounter_class"]])
        assert r["n"] == len(vals)
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert q in vals
            lo = vals[max(0, math.ceil((p - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, math.ceil((p + 0.01) * len(vals)) - 1)]
            assert lo <= q <= hi


def test_sampled_profile_laws(spark, sf001):
    full = {(r["check"], r["column"]): r["value"] for r in jobs.profile_patients(spark, sf001).collect()}
    got = {(r["check"], r["column"]): r["value"] for r in jobs.profile_patients_sampled(spark, sf001).collect()}
    assert set(got) == set(full)
    derived = {"distinct_ids", "surplus_rows", "repeated_id_rows"}
    for (check, col), v in got.items():
        if check not in derived:
            f = full[(check, col)]
            assert abs(v - 0.1 * f) <= 4 * math.sqrt(0.09 * f) + 2
    assert got[("distinct_ids", "Id")] <= min(got[("rows", "*")], full[("distinct_ids", "Id")])
    assert got[("surplus_rows", "Id")] == got[("rows", "*")] - got[("distinct_ids", "Id")]
    assert got[("repeated_id_rows", "Id")] == got[("surplus_rows", "Id")] - got[("null_ids", "Id")]


def test_identity_links_match_union_find(spark, sf001):
    latest = jobs.latest_patient_versions(spark, sf001).select("Id", "SSN", "DRIVERS", "PASSPORT").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in latest:
        for c in ("SSN", "DRIVERS", "PASSPORT"):
            if r[c]:
                parent[find(("id", r["Id"]))] = find((c, r[c]))
    groups = defaultdict(list)
    for r in latest:
        groups[find(("id", r["Id"]))].append(r["Id"])
    want = {i: (min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for i in ids}
    got = {r["Id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.patient_identity_links(spark, sf001).collect()}
    assert got == want


def test_curated_silver_is_clean_patients_stamped(spark, sf001, tmp_path):
    silver = runs.curate_silver_patients(spark, sf001, str(tmp_path / "lake"))
    clean = jobs.clean_patients(spark, sf001)
    assert silver.select(*clean.columns).exceptAll(clean).count() == 0 and silver.count() == clean.count()
    assert silver.select("loaded_at").distinct().count() == 1


def test_keyless_append_twice(spark, sf001, tmp_path):
    out = runs.silver_medications_append(spark, sf001, str(tmp_path / "lake"))
    meds = jobs.distinct_medication_records(spark, sf001).agg(F.sum("copies")).first()[0]
    assert out.count() == 2 * meds and out.select("loaded_at").distinct().count() == 2


def test_quarantine_and_screened_rows_partition_the_feed(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    held = runs.patient_rule_violations(spark, sf001, root)
    lake = Lake(spark, root)
    screened = lake.read("screened_patients")
    total = spark.read.parquet(f"{sf001}/patients.parquet").count()
    assert held.count() + screened.count() == total
    assert held.where(F.size("reasons") == 0).count() == 0


def test_polypharmacy_on_the_tables_matches_a_sweep(spark, sf001):
    import datetime as dt
    fmt = "%Y-%m-%dT%H:%M:%SZ"

    def parse(s):
        try:
            return dt.datetime.strptime(s, fmt) if s and len(s) == 20 else None
        except ValueError:
            return None
    recs = defaultdict(list)
    for r in jobs.distinct_medication_records(spark, sf001).select("PATIENT", "CODE", "START", "STOP").collect():
        s, e = parse(r["START"]), parse(r["STOP"])
        if s is None or (e is not None and e <= s):
            continue
        recs[r["PATIENT"]].append((r["CODE"], s, e))
    want = {}
    for p, rs in recs.items():
        best, first = 0, None
        for t in sorted({s for _, s, _ in rs} | {e for _, _, e in rs if e is not None}):
            n = len({c for c, s, e in rs if s <= t and (e is None or t < e)})
            if n > best:
                best, first = n, t
        if best >= 5:
            want[p] = (best, first)
    got = {r["PATIENT"]: (r["max_concurrent"], r["first_reached"]) for r in jobs.polypharmacy_patients(spark, sf001).collect()}
    assert got == want
