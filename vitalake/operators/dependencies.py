"""Minimal keys of a table, and columns that follow from others.

A set of columns is refuted as a key by two records that agree in all of it,
and as the source of another column by records that agree in the set but not in
that column.  The search keeps such refutations and goes round: it names the
smallest sets that no refutation speaks against, looks for records that agree
in one of them, and learns from every such pair.  It looks among a few records
first, then among records that happen to be stored together, and ends when all
records refute none of the sets named, so the result holds for all.

To compare all records, they are dealt out by a few columns that many of the
named sets have in common: records that agree in such a set then lie in one
task, which tries all these sets on them.  So the data shuffled grows with the
records and the few common columns, not with the number of sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.session import saved

# Functions run by workers travel with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_RECORDS = 20_000
RECORDS_PER_TASK = 200_000
#: Records are dealt out by columns only if no group of equal values holds more than this share of them.
LARGEST_SHARE = 0.01


def _minimal_sets(agreements: Iterable[int], columns: int, target: int = 0) -> set[int]:
    """The smallest column sets (as bit masks) reaching outside every agreement that leaves `target` open."""
    open_sets = {a for a in agreements if not a & target}
    found = {0}
    for agreed in open_sets:
        if any(agreed != wider and agreed & wider == agreed for wider in open_sets):
            continue  # reaching outside the wider one is enough
        outside = [1 << i for i in range(columns) if not (agreed | target) >> i & 1]
        fit = {s for s in found if s & ~agreed}
        longer = {s | bit for s in found - fit for bit in outside}
        found = fit | {s for s in longer if not any(f & s == f for f in fit)}
    return found


def _members(s: int, columns: int) -> list[int]:
    return [i for i in range(columns) if s >> i & 1]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Column hashes times an odd number for each column; the sum over a column set names the group of a record."""
    odd = np.random.default_rng(1).integers(0, 1 << 63, len(values), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values * odd[:, None]


def _agreements(values: np.ndarray, tried: Iterable[int]) -> set[int]:
    """All columns in which two records agree, for neighbours in every group that agrees in a tried column set.

    `values` has a row of hashes for each column.  If a column differs within a
    group, it does so between some neighbours.
    """
    found: set[int] = set()
    mixed, columns = _mixed(values), len(values)
    for s in tried:
        groups = mixed[_members(s, columns)].sum(axis=0, dtype=np.uint64)
        ordered = np.sort(groups)
        if not (ordered[1:] == ordered[:-1]).any():
            continue
        order = np.argsort(groups)
        same = groups[order[1:]] == groups[order[:-1]]
        one, other = order[1:][same], order[:-1][same]
        agreed = sum((values[i][one] == values[i][other]).astype(np.int64) << i for i in range(columns))
        found.update(np.unique(agreed).tolist())
    return found


def _among(records: DataFrame, tried: Iterable[int], at_once: int | None = None) -> set[int]:
    """Agreements between records of the same partition, or of every `at_once` records in it."""
    tried = sorted(tried)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = set(), []

        def use() -> None:
            if held:
                found.update(_agreements(np.concatenate(held, axis=1), tried))
                held.clear()

        for batch in batches:
            held.append(np.array([c.to_numpy() for c in batch.columns]).view(np.uint64))
            if at_once and sum(h.shape[1] for h in held) >= at_once:
                use()
        use()
        yield pa.RecordBatch.from_pydict({"agreed": pa.array(sorted(found), pa.int64())})

    return {r["agreed"] for r in records.mapInArrow(compare, "agreed long").distinct().collect()}


def _among_all(hashes: DataFrame, records: int, some: np.ndarray, pending: set[int]) -> tuple[set[int], set[int]]:
    """Agreements between any records in as many of the pending column sets as one shuffle serves; and these sets."""
    columns, mixed = len(hashes.columns), _mixed(some)

    def largest(s: int) -> float:
        """The share of records in the largest group that agrees in a column set."""
        return np.unique(mixed[_members(s, columns)].sum(axis=0, dtype=np.uint64), return_counts=True)[1].max() / some.shape[1]

    common = {1 << i | 1 << j for i in range(columns) for j in range(i + 1)} | pending - {0}
    served = {s: {t for t in pending if s & t == s} for s in common} if some.size else {}
    for by in sorted((s for s in served if served[s]), key=lambda s: (-len(served[s]), s)):
        if largest(by) <= LARGEST_SHARE:
            tasks = max(hashes.sparkSession.sparkContext.defaultParallelism, -(-records // RECORDS_PER_TASK))
            dealt = hashes.repartition(tasks, *[hashes.columns[i] for i in _members(by, columns)])
            return _among(dealt, served[by]), served[by]
    return _among_crowded(hashes, pending), pending


def _among_crowded(hashes: DataFrame, tried: set[int]) -> set[int]:
    """The same for sets with few or very large groups, which shrink before they are shuffled: what whole groups agree in."""
    rows = hashes.withColumn("tried", F.explode(F.array(*[F.lit(t) for t in sorted(tried)])))
    members = [F.when(F.col("tried").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)) for i, c in enumerate(hashes.columns)]
    # Two hashes over different orders of the columns name a group, as one alone could repeat among billions of groups.
    groups = rows.groupBy("tried", F.xxhash64("tried", *members).alias("a"), F.xxhash64(*members[::-1], "tried").alias("b")).agg(
        F.count(F.lit(1)).alias("records"), *[(F.min(c) == F.max(c)).alias(c) for c in hashes.columns]).where("records > 1")
    agreed = sum((F.when(F.col(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(hashes.columns)), F.lit(0))
    return {r["agreed"] for r in groups.select(agreed.alias("agreed")).distinct().collect()}


def keys_and_dependencies(rows: DataFrame) -> DataFrame:
    """Every minimal key and minimal dependency of the distinct rows: ``kind``, ``columns`` and ``determines``.

    Nulls equal each other.  Sets that are keys determine every column and are
    listed as keys only.  A table with fewer than two different rows has the
    empty set as its key.  Values are compared by 64-bit hashes.  For tables of
    up to 30 columns; the time grows with the number of sets found.
    """
    names = rows.columns
    hashes = saved(rows.select(*[F.xxhash64(F.col(f"`{c}`")).alias(f"h{i}") for i, c in enumerate(names)]).distinct())
    records = hashes.count()
    some = hashes.sample(min(1.0, FIRST_RECORDS / max(1, records)), seed=1).toPandas().to_numpy(np.int64).T.copy().view(np.uint64)
    refuted: set[int] = set()
    for look in (lambda pending: (_agreements(some, pending), pending),
                 lambda pending: (_among(hashes, pending, RECORDS_PER_TASK), pending),
                 lambda pending: _among_all(hashes, records, some, pending)):
        tried: set[int] = set()
        while True:
            keys = _minimal_sets(refuted, len(names))
            sources = [_minimal_sets(refuted, len(names), 1 << i) - keys for i in range(len(names))]
            pending = keys.union(*sources) - tried
            if not pending:
                break
            learnt, looked_at = look(pending)
            tried |= looked_at
            refuted |= learnt

    def named(s: int) -> list[str]:
        return [c for i, c in enumerate(names) if s >> i & 1]

    found = [("key", named(k), None) for k in sorted(keys)]
    found += [("dependency", named(s), names[i]) for i, sets in enumerate(sources) for s in sorted(sets)]
    return rows.sparkSession.createDataFrame(found, "kind string, columns array<string>, determines string")
