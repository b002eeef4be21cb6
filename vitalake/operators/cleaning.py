"""Patient cleaning: from raw record versions to one trustworthy row per patient.

The rules run in a fixed order, each a DataFrame-to-DataFrame step:

1. ``drop_null_id``        rows without an Id cannot be keyed;
2. ``keep_latest``         one row per Id, the latest delivered version;
3. ``drop_identifiers``    SSN, driver licence and passport leave the data;
4. ``standardize_text``    CITY and GENDER upper-cased and space-trimmed,
                           MARITAL likewise with null as ``UNKNOWN``;
5. ``parse_dates``         BIRTHDATE and DEATHDATE become dates (invalid text is null);
6. ``date_order_filter``   drop rows whose death precedes birth, or whose
                           death is set while birth is unknown.

Deduplication runs before the date filter: a patient whose latest version
is invalid drops out rather than falling back to an older version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.parsing import parse_date
from vitalake.functions.text import upper_trim, upper_trim_default
from vitalake.operators.versions import latest_per_key, non_null_keys

PATIENT_KEY = ("Id",)
IDENTIFIERS = ("SSN", "DRIVERS", "PASSPORT")
UPPER_TRIMMED = ("CITY", "GENDER")
DEFAULTED = {"MARITAL": "UNKNOWN"}
DATES = ("BIRTHDATE", "DEATHDATE")


def drop_null_id(df: DataFrame, keys: Sequence[str] = PATIENT_KEY) -> DataFrame:
    """Drop rows whose key has a null part: they cannot be matched or de-duplicated."""
    return non_null_keys(df, keys)


def keep_latest(df: DataFrame, keys: Sequence[str] = PATIENT_KEY) -> DataFrame:
    """One row per key: the latest delivered version (ranked on the other columns when arrival is in the key)."""
    return latest_per_key(df, keys, None if "delivered_at" in keys else "delivered_at")


def drop_identifiers(df: DataFrame, cols: Sequence[str] = IDENTIFIERS, strict: bool = True) -> DataFrame:
    """Remove identifier columns.  With `strict`, a name the table lacks is an error, not a silent no-op."""
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"identifier columns not in table: {missing}")
    return df.drop(*cols)


def standardize_text(
    df: DataFrame, cols: Sequence[str] = UPPER_TRIMMED, defaults: dict[str, str] | None = None
) -> DataFrame:
    """Upper-case and space-trim text categories; null stays null except where a default is given."""
    defaults = DEFAULTED if defaults is None else defaults
    changes = {c: upper_trim(c) for c in cols}
    changes.update({c: upper_trim_default(c, d) for c, d in defaults.items()})
    return df.withColumns(changes)


def parse_dates(df: DataFrame, cols: Sequence[str] = DATES) -> DataFrame:
    """Turn date texts into dates; text that is not a valid ``YYYY-MM-DD`` date becomes null."""
    return df.withColumns({c: parse_date(c) for c in cols})


def keep_valid_date_order(df: DataFrame, start: str = "BIRTHDATE", end: str = "DEATHDATE") -> DataFrame:
    """Keep rows whose `end` is null or not before `start`; a set `end` with a null `start` is dropped."""
    return df.where(F.col(end).isNull() | (F.col(end) >= F.col(start)))


CLEANING_STEPS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("drop_null_id", drop_null_id),
    ("keep_latest", keep_latest),
    ("drop_identifiers", drop_identifiers),
    ("standardize_text", standardize_text),
    ("parse_dates", parse_dates),
    ("date_order_filter", keep_valid_date_order),
]


def clean_patients(df: DataFrame, keys: Sequence[str] = PATIENT_KEY) -> DataFrame:
    """Apply every cleaning step in order: one row per surviving patient Id.

    With `keys` extended by delivery columns (``Id, source_file,
    delivered_at``), each delivery is cleaned on its own in the same pass.
    """
    df = keep_latest(drop_null_id(df, PATIENT_KEY), keys)
    for _, step in CLEANING_STEPS[2:]:
        df = step(df)
    return df


def audit_counts(df: DataFrame, steps=CLEANING_STEPS) -> DataFrame:
    """Rows entering and leaving each step: ``(step_no, step, rows_in, rows_out)``.

    Every step's output is tagged with its step number and all are counted
    in one aggregation (pivoted into a single row), so the figures are exact
    even when Spark re-runs tasks after a lost executor, which counters
    updated during a job cannot promise.  Steps after the de-duplication
    share its shuffle.
    """
    frames, current = [df.select(F.lit(0).alias("__k"))], df
    for i, (_, step) in enumerate(steps, start=1):
        current = step(current)
        frames.append(current.select(F.lit(i).alias("__k")))
    tagged = frames[0]
    for f in frames[1:]:
        tagged = tagged.unionByName(f)
    n = len(steps)
    counts = tagged.groupBy().pivot("__k", list(range(n + 1))).count()
    rows = [F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                     F.coalesce(F.col(f"`{i}`"), F.lit(0)).cast("bigint").alias("rows_in"),
                     F.coalesce(F.col(f"`{i + 1}`"), F.lit(0)).cast("bigint").alias("rows_out"))
            for i, (name, _) in enumerate(steps)]
    return counts.select(F.inline(F.array(*rows)))
