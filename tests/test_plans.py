"""Plan shapes: scans shared, shuffles counted, filters and projections pushed into the scan, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from vitalake.plans import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree(text: str) -> str:
    """The operator tree at the top of a formatted plan (node details follow after a blank line)."""
    return text.split("\n\n")[0]


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, tree(text)))


def test_profile_reads_the_table_once(spark, sf001):
    p = plan(jobs.profile_patients(spark, sf001))
    assert count(r"Scan parquet", p) == 1


def test_patient_cleaning_shuffles_once(spark, sf001):
    p = plan(jobs.clean_patients(spark, sf001))
    assert count(r"Exchange", p) == 1
    assert "partial_max" in p


def test_row_finders_prune_columns(spark, sf001):
    p = plan(jobs.bad_id_length_rows(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"Id", "source_file", "delivered_at"}


def test_time_travel_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.patients_as_of(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(delivered_at", p)


@pytest.mark.parametrize("name", ["clean_patients", "profile_patients", "numeric_summary", "fact_encounters",
                                  "gold_encounter_report", "polypharmacy_patients", "readmissions_30d",
                                  "key_duplicate_summary", "comorbidity_pairs", "referential_integrity", "patient_scd2_history"])
def test_no_python_in_the_plan(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
