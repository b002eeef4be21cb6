"""Reading delivered files: exact text, nulls versus empty strings, file names, failure isolation."""

from __future__ import annotations

import datetime as dt
import gzip

from vitalake.plans.bronze import ingest_bronze
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import FEEDS, PATIENTS

HEADER = ",".join(PATIENTS.columns)


def _line(values: dict) -> str:
    return ",".join(values.get(c, "") for c in PATIENTS.columns)


def test_missing_feed_fails_alone(spark, tmp_path):
    for name, feed in FEEDS.items():
        if name == "conditions":
            continue
        d = tmp_path / "landing" / name / "d1"
        d.mkdir(parents=True)
        (d / f"{name}_2024-01.csv").write_text(",".join(feed.columns) + "\n", encoding="utf-8")
    at = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)
    status = {r["dataset"]: r for r in ingest_bronze(spark, str(tmp_path / "landing"), str(tmp_path / "lake"), at).collect()}
    assert status["conditions"]["status"] == "failed" and status["conditions"]["rows_written"] == 0
    assert all(status[n]["status"] == "ok" for n in ("patients", "encounters", "medications"))


def test_rerun_appends_again_with_lineage(spark, tmp_path):
    d = tmp_path / "landing" / "patients" / "d1"
    d.mkdir(parents=True)
    (d / "patients_2024-01.csv").write_text(HEADER + "\n" + _line({"Id": "p1"}) + "\n" + _line({"Id": "p1"}) + "\n")
    at = dt.datetime(2024, 2, 1, 23, 30, tzinfo=dt.timezone.utc)
    for _ in range(2):
        ingest_bronze(spark, str(tmp_path / "landing"), str(tmp_path / "lake"), at, {"patients": FEEDS["patients"]})
    bronze = Lake(spark, str(tmp_path / "lake")).read("bronze_patients")
    rows = bronze.collect()
    assert len(rows) == 4 and {r["ingest_date"] for r in rows} == {dt.date(2024, 2, 1)}
    assert {r["source_file"] for r in rows} == {"patients_2024-01.csv"}
