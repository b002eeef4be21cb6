"""The distributed operators against brute-force Python on generated data (with ties, nulls, hot groups)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalake.operators.clinical import polypharmacy
from vitalake.operators.cleaning import clean_patients
from vitalake.operators.cooccurrence import code_pair_counts
from vitalake.operators import graph
from vitalake.operators.graph import components, shared_value_edges
from vitalake.session import saved
from vitalake.operators.sweeps import running_sum

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400), st.integers(-3, 3)), min_size=1,
                max_size=60))
def test_bucketed_running_sum(spark, rows):
    rows = [(g, t, d, i) for i, (g, t, d) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, t int, d int, i int")
    out = running_sum(df, ["g"], [F.col("t"), F.col("i")], "d", (F.col("t") / 50).cast("int"))
    got = {r["i"]: r["running"] for r in out.collect()}
    want, acc = {}, defaultdict(int)
    for g, t, d, i in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        acc[g] += d
        want[i] = acc[g]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(1, 9)), min_size=1, max_size=80))
def test_code_pairs(spark, rows):
    df = spark.createDataFrame([(f"p{p}", c) for p, c in rows], "PATIENT string, CODE long")
    got = {(r["code_a"], r["code_b"]): r["patients"] for r in code_pair_counts(df).collect()}
    held = defaultdict(set)
    for p, c in rows:
        held[p].add(c)
    want = defaultdict(int)
    for codes in held.values():
        for a, b in itertools.combinations(sorted(codes), 2):
            want[(a, b)] += 1
    assert got == dict(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 8)), min_size=1, max_size=40))
def test_components(spark, edges):
    df = spark.createDataFrame([(f"n{a:02d}", f"v{b}") for a, b in edges], "node string, value string")
    got = {r["node"]: r["component"] for r in components(shared_value_edges(df, "node", "value")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(f"n{a:02d}"), find(f"v{b}")
        parent[ra] = rb
    groups = defaultdict(list)
    for a, _ in edges:
        groups[find(f"n{a:02d}")].append(f"n{a:02d}")
    want = {n: min(ns) for ns in groups.values() for n in ns if len(set(ns)) > 1}
    assert got == want


def test_long_chain_is_one_component(spark, monkeypatch):
    saves = []
    monkeypatch.setattr(graph, "saved", lambda df: saves.append(df) or saved(df))
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {tuple(r) for r in components(chain).collect()} == {(n, 0) for n in range(301)}
    assert len(saves) <= 2 + 2 * 12


def _brute_poly(records):
    by_patient = defaultdict(list)
    for p, c, s, e in records:
        if s is None or (e is not None and e <= s):
            continue
        by_patient[p].append((c, s, e))
    out = {}
    for p, recs in by_patient.items():
        instants = sorted({s for _, s, _ in recs} | {e for _, _, e in recs if e is not None})
        best, first = 0, None
        for t in instants:
            n = len({c for c, s, e in recs if s <= t and (e is None or t < e)})
            if n > best:
                best, first = n, t
        if best >= 5:
            out[p] = (best, first)
    return out


def _fmt(t):
    return None if t is None else t.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_polypharmacy_against_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    records = []
    for p in range(12):
        for _ in range(rnd.randint(3, 40)):
            s = base + dt.timedelta(days=rnd.randint(0, 900))
            e = None if rnd.random() < 0.2 else s + dt.timedelta(days=rnd.randint(-5, 200))
            records.append((f"p{p}", rnd.randint(1, 9), s, e))
    records.append(("p0", 1, base, base))
    rows = [(p, c, _fmt(s), _fmt(e) if rnd.random() > 0.05 else "bad") for p, c, s, e in records]
    parsed = [(p, c, s, None if e == "bad" else e) for (p, c, _, e0), (_, _, s, e) in zip(rows, records)
              for e in [None if e0 == "bad" else e]]
    df = spark.createDataFrame([(p, c, s, e) for p, c, s, e in rows], "PATIENT string, CODE long, START string, STOP string")
    got = {r["PATIENT"]: (r["max_concurrent"], r["first_reached"]) for r in polypharmacy(df).collect()}
    assert got == _brute_poly(parsed)


def test_cleaning_is_idempotent_on_its_output_shape(spark, sf001):
    from vitalake.plans import inputs
    once = inputs.clean(spark, sf001)
    again = clean_patients(once.withColumns({
        "SSN": F.lit(None).cast("string"), "DRIVERS": F.lit(None).cast("string"),
        "PASSPORT": F.lit(None).cast("string"),
        "BIRTHDATE": F.date_format("BIRTHDATE", "yyyy-MM-dd"), "DEATHDATE": F.date_format("DEATHDATE", "yyyy-MM-dd")}))
    assert once.exceptAll(again.select(*once.columns)).count() == 0
    assert again.count() == once.count()
    assert once.groupBy("Id").count().where("count > 1").count() == 0
    assert once.where(F.col("MARITAL").isNull()).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from vitalake.plans import inputs
    from vitalake.operators.versions import latest_per_key
    enc = inputs.feed(spark, sf001, "encounters")
    a = latest_per_key(enc, ["Id"])
    b = latest_per_key(enc.repartition(13, "PATIENT").sortWithinPartitions(F.rand(3)), ["Id"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300), st.booleans()), min_size=1, max_size=50))
def test_first_after(spark, rows):
    from vitalake.operators.sweeps import first_after
    q = [(g, t, i) for i, (g, t, is_q) in enumerate(rows) if is_q]
    tg = [(g, t) for g, t, is_q in rows if not is_q]
    if not q:
        return
    qdf = spark.createDataFrame(q, "g string, t int, i int")
    tdf = spark.createDataFrame(tg or [("zz", 0)], "g string, t int")
    got = {r["i"]: r["nxt"] for r in first_after(qdf, tdf, ["g"], "t", "nxt", lambda c: (c / 40).cast("int")).collect()}
    want = {i: min([u for h, u in tg if h == g and u > t], default=None) for g, t, i in q}
    assert got == want
