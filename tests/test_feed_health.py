"""Stored feed profiles, drift between loads, key discovery and the research history."""

from __future__ import annotations

import hashlib
import hmac
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck, rows_of
from tests.rows import when
from vitalake.operators import dependencies
from vitalake.operators.dependencies import keys_and_dependencies
from vitalake.operators.drift import load_drift
from vitalake.plans import inputs, jobs, runs
from vitalake.plans.reference_sql import IDENTIFIED_EVENT_HISTORY
from vitalake.sources.feeds import FEEDS, LINEAGE


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_stay_within_the_stated_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {(r["dataset"], r["load_date"], r["column"]): r for r in runs.update_feed_profile(spark, folder).collect()}
    con, seen = duck(folder), 0
    for feed in FEEDS.values():
        dates = [d for d, in con.sql(f"SELECT DISTINCT CAST(delivered_at AS DATE) FROM {feed.name}").fetchall()]
        for date in (min(dates), sorted(dates)[len(dates) // 2], max(dates)):
            for c in feed.columns:
                r = got[feed.name, date, c]
                values = [v for v, in con.execute(f'SELECT "{c}" FROM {feed.name} WHERE CAST(delivered_at AS DATE) <= ?', [date]).fetchall()]
                present = [v for v in values if v is not None]
                exact = len({"NaN" if v != v else v for v in present})
                assert (r["rows"], r["nulls"]) == (len(values), len(values) - len(present))
                assert abs(r["distinct_approx"] - exact) <= max(0.05 * exact, 2)
                numbers = [float(v) for v in present if v == v] if c in feed.measures else []
                assert (r["min"], r["max"]) == ((min(numbers), max(numbers)) if numbers else (None, None))
                for p in (25, 50, 75):
                    q = r[f"p{p}"]
                    assert (q is None) == (not numbers)
                    if numbers:
                        assert sum(v <= q for v in numbers) >= (p / 100 - 0.02) * len(numbers)
                        assert sum(v < q for v in numbers) <= (p / 100 + 0.02) * len(numbers)
        seen += len(dates) * len(feed.columns)
    assert len(got) == seen


def test_drift_equals_brute_force(spark):
    rng, nan = random.Random(3), float("nan")
    rows = [(load, rng.choice([None, nan, -1.0, 0.0, 5.0 * load, rng.random()]), rng.choice([None, "", "a", "B", "é", "\U0001F600", "�"]), 2**53 + rng.randrange(3))
            for load in (1, 2, 4) for _ in range(40 * load)]
    got = {(r["load_date"].day, r["column"]): r for r in load_drift(
        spark.createDataFrame(rows, "d int, x double, t string, n long").select(F.make_date(F.lit(2024), F.lit(1), "d").alias("load_date"), "x", "t", "n"),
        ["x", "t", "n"]).collect()}
    assert len(got) == 6
    for (load, column), r in got.items():
        at = "dxtn".index(column)
        ranks = {d: [(0,) if v[at] is None else (2,) if v[at] != v[at] else (1, v[at]) for v in rows if v[0] == d] for d in (load, r["previous_date"].day)}
        new, old = ranks.values()
        want = max(abs(sum(a <= v for a in new) / len(new) - sum(a <= v for a in old) / len(old)) for v in new + old)
        assert r["distance"] == pytest.approx(want) and (r["rows"], r["previous_rows"]) == (len(new), len(old))


def brute_force(rows: set[tuple], names: list[str]) -> set[tuple]:
    sets = [s for size in range(len(names) + 1) for s in combinations(range(len(names)), size)]
    distinct = {s: len({tuple(r[i] for i in s) for r in rows}) for s in sets}
    keys = [s for s in sets if distinct[s] == len(rows)]
    found = {("key", s, None) for s in keys if not any(set(k) < set(s) for k in keys)}
    for i in range(len(names)):
        sources = [s for s in sets if i not in s and distinct[s] == distinct[tuple(sorted((*s, i)))]]
        found |= {("dependency", s, i) for s in sources if s not in keys and not any(set(k) < set(s) for k in sources)}
    return {(kind, tuple(names[i] for i in s), None if i is None else names[i]) for kind, s, i in found}


@pytest.mark.parametrize("seed", range(4))
def test_keys_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(a, rng.randrange(3), None if a % 3 else a % 2, "x", rng.choice(["", None, "y"])) for a in (rng.randrange(12) for _ in range((0, 1, 15, 40)[seed]))]
    got = keys_and_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d string, `e.f` string")).collect()
    assert {(r["kind"], tuple(r["columns"]), r["determines"]) for r in got} == brute_force(set(rows), ["a", "b", "c", "d", "e.f"])
    assert len(got) == len(set(map(str, got)))


def test_one_shuffle_serves_all_sets_with_a_common_column(spark):
    # of 30,001 records only the last agrees with another one in the columns a, b and c
    hashes = spark.range(30_000).selectExpr("id div 2 a", "id % 2 b", "id % 2 c", "id d").union(spark.sql("SELECT 5L, 1L, 1L, -1L"))
    some = np.array(hashes.limit(1000).collect(), dtype=np.uint64).T.copy()
    found, served = dependencies._among_all(hashes, 30_001, some, {0b0011, 0b0101, 0b0111})
    assert (found, served) == ({0b0111}, {0b0011, 0b0101, 0b0111})


def test_a_single_repeat_among_many_records_refutes_a_key(spark):
    rows = spark.range(30_000).selectExpr("id div 2 a", "id % 2 b", "id % 3 c").union(spark.sql("SELECT 5L, 1L, 7L"))
    assert {(r["kind"], tuple(r["columns"]), r["determines"]) for r in keys_and_dependencies(rows).collect()} == brute_force(
        set(map(tuple, rows.collect())), rows.columns)


def test_agreements_of_neighbours_refute_what_a_group_refutes():
    values = np.array([[1, 1, 1, 2], [5, 5, 6, 7], [3, 4, 4, 4]], dtype=np.uint64)
    assert dependencies._agreements(values, [0b001]) <= {0b001, 0b011, 0b101}
    assert any(not a & 0b010 for a in dependencies._agreements(values, [0b001]))
    assert dependencies._agreements(values, [0b011]) == {0b011}
    assert dependencies._agreements(values, [0b111]) == set()


def test_keys_of_condition_feed(spark, odd):
    rows = inputs.feed(spark, odd, "conditions").drop(*LINEAGE)
    got = jobs.discover_feed_keys(spark, odd).where("dataset = 'conditions'").collect()
    assert {(r["kind"], tuple(r["columns"]), r["determines"]) for r in got} == brute_force(set(map(tuple, rows.collect())), rows.columns)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_research_history_hides_only_who_and_when(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def pseudonym(value):
        return None if value is None else hmac.new(b"made-up secret", value.encode(), hashlib.sha256).hexdigest()

    want = duck(folder).sql(IDENTIFIED_EVENT_HISTORY).df()
    want["subject"], want["visit"] = want["subject"].map(pseudonym), want["visit"].map(pseudonym)
    got = jobs.research_event_history(spark, folder, "made-up secret")
    assert got.columns == list(want.columns)
    assert rows_of(got.toPandas(), 9) == rows_of(want, 9) and len(want)
    assert not {r["subject"] for r in jobs.research_event_history(spark, folder).select("subject").distinct().collect()} & set(want["subject"])
