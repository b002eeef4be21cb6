"""Results do not depend on the session time zone: business times are UTC text, instants are absolute."""

from __future__ import annotations

from collections import Counter

import pytest

from vitalake.plans import jobs

NAMES = ["fact_encounters", "encounters_by_month_class", "encounter_arrival_lag", "readmissions_30d",
         "patients_as_of", "dim_date", "text_date_summary"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_any_session_zone(spark, tiny, name):
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(Counter(map(tuple, getattr(jobs, name)(spark, tiny).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
