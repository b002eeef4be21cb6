"""One key holding a large share of the rows: results stay exact when the hot group is split."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from vitalake.operators.cooccurrence import code_pair_counts
from vitalake.operators.graph import components, shared_value_edges
from vitalake.operators.sweeps import first_after, month_bucket, running_sum
from vitalake.operators.versions import latest_per_key


def test_latest_version_of_a_hot_key(spark):
    rnd = random.Random(1)
    rows = [("hot" if i % 3 else f"k{i}", rnd.randint(0, 50), f"v{rnd.randint(0, 9)}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, delivered_at int, v string").repartition(16)
    got = {r["k"]: (r["delivered_at"], r["v"]) for r in latest_per_key(df, ["k"]).collect()}
    want = {}
    for k, t, v in rows:
        want[k] = max(want.get(k, (t, v)), (t, v))
    assert got == want


def test_running_sum_of_a_hot_group_over_many_buckets(spark):
    base = dt.datetime(2020, 1, 1)
    rnd = random.Random(2)
    rows = [("hot" if i % 4 else "cold", base + dt.timedelta(hours=rnd.randint(0, 24 * 700)), rnd.choice([1, -1]), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t timestamp, d int, i int").repartition(8)
    out = running_sum(df, ["g"], [F.col("t"), F.col("i")], "d", month_bucket(F.col("t")))
    got = {r["i"]: r["running"] for r in out.collect()}
    acc, want = defaultdict(int), {}
    for g, t, d, i in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        acc[g] += d
        want[i] = acc[g]
    assert got == want


def test_next_event_for_a_hot_group(spark):
    base = dt.datetime(2021, 1, 1)
    rnd = random.Random(3)
    queries = [("hot", base + dt.timedelta(days=rnd.randint(0, 400)), i) for i in range(600)]
    targets = [("hot", base + dt.timedelta(days=rnd.randint(0, 420))) for _ in range(300)]
    q = spark.createDataFrame(queries, "g string, t timestamp, i int")
    t = spark.createDataFrame(targets, "g string, t timestamp")
    got = {r["i"]: r["nxt"] for r in first_after(q, t, ["g"], "t", "nxt").collect()}
    want = {i: min([u for _, u in targets if u > s], default=None) for _, s, i in queries}
    assert got == want


def test_pairs_when_one_patient_holds_every_code(spark):
    rows = [("hot", c) for c in range(1, 40)] + [(f"p{i}", c) for i in range(30) for c in (i % 5 + 1, 7)]
    got = {(r["code_a"], r["code_b"]): r["patients"]
           for r in code_pair_counts(spark.createDataFrame(rows, "PATIENT string, CODE long")).collect()}
    held = defaultdict(set)
    for p, c in rows:
        held[p].add(c)
    want = defaultdict(int)
    for codes in held.values():
        for a, b in itertools.combinations(sorted(codes), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_components_with_a_value_shared_by_a_third_of_records(spark):
    # made-up identifier values for the test
    edges = [(f"n{i:04d}", "SSN:000-00-0000" if i % 3 == 0 else f"SSN:{i}") for i in range(900)]
    edges += [(f"n{i:04d}", f"P:{i // 2}") for i in range(1, 900, 3)]
    holders = spark.createDataFrame(edges, "node string, value string")
    got = {r["node"]: r["component"] for r in components(shared_value_edges(holders, "node", "value")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for a, _ in edges:
        groups[find(a)].append(a)
    want = {n: min(ns) for ns in groups.values() for n in ns if len(set(ns)) > 1}
    assert got == want
