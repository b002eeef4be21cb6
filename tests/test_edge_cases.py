"""Hand-written edge cases of the cleaning, quality and upsert rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import  when
from vitalake.operators.cleaning import clean_patients


def test_as_of_law(spark, sf001):
    from vitalake.plans import jobs
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    a = jobs.patients_as_of(spark, sf001, late)
    b = jobs.latest_patient_versions(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    early = jobs.patients_as_of(spark, sf001, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)).select("Id")
    assert early.join(jobs.patients_as_of(spark, sf001).select("Id"), "Id", "left_anti").count() == 0
