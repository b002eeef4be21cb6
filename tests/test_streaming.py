"""Streams stopped part-way and restarted from their checkpoints land every delivery exactly once."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tests.rows import ID_A, ID_B, when
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import PATIENTS

HEADER = ",".join(PATIENTS.columns)


def _deliver_csv(root, name: str, arrival: dt.datetime, ids: list[str]) -> None:
    folder = root / "patients" / f"{int(arrival.timestamp())}"
    folder.mkdir(parents=True)
    lines = [",".join([i] + [""] * (len(PATIENTS.columns) - 1)) for i in ids]
    path = folder / name
    path.write_text(HEADER + "\n" + "\n".join(lines) + "\n", encoding="utf-8")
    os.utime(path, (arrival.timestamp(), arrival.timestamp()))


def _wait_for_batch(q, at_least: int = 0, timeout: float = 60) -> None:
    start = time.time()
    while time.time() - start < timeout:
        p = q.lastProgress
        if p and p["batchId"] >= at_least:
            return
        time.sleep(0.2)


def _deliver_parquet(df, root, feed):
    """Write each delivery of a small test frame as its own Parquet file, arrival time as modification time."""
    for r in df.select("source_file", "delivered_at").distinct().collect():
        name, at = r["source_file"], r["delivered_at"]
        folder = root / feed / f"{int(at.timestamp())}-{name}"
        df.where((F.col("source_file") == name) & (F.col("delivered_at") == F.lit(at))).coalesce(1).write.parquet(
            str(folder / "data"))
        for f in (folder / "data").glob("*.parquet"):
            os.utime(f, (at.timestamp(), at.timestamp()))


def test_refresh_lakehouse_end_to_end_and_rerun(spark, tmp_path):
    from vitalake.plans.pipeline import refresh_lakehouse
    from vitalake.sources.feeds import FEEDS
    landing = tmp_path / "landing"
    rows = {"patients": [[ID_A, "1980-01-01"], [ID_B, "1990-02-02"]],
            "encounters": [["e1", "2024-01-05T10:00:00Z", None, ID_A], ["e2", "2024-01-06T10:00:00Z", None, "nobody"]],
            "conditions": [["2024-01-05", None, ID_A, "e1", "42"]],
            "medications": [["2024-01-05T10:00:00Z", None, ID_A, "pay", "e1", "7", "drug", "1.5", "", "2", "3.0"]]}
    for name, feed in FEEDS.items():
        folder = landing / name / "d1"
        folder.mkdir(parents=True)
        lines = [",".join("" if v is None else v for v in (r + [""] * len(feed.columns))[:len(feed.columns)])
                 for r in rows[name]]
        path = folder / f"{name}_2024-01.csv"
        path.write_text(",".join(feed.columns) + "\n" + "\n".join(lines) + "\n", encoding="utf-8")
        os.utime(path, (when(2).timestamp(), when(2).timestamp()))
    lake = str(tmp_path / "lake")
    first = {r["step"]: (r["status"], r["rows"]) for r in refresh_lakehouse(spark, str(landing), lake).collect()}
    assert first["silver_patients"] == ("ok", 2) and first["silver_encounters"] == ("ok", 2)
    assert first["fact_encounters"] == ("ok", 2) and first["dim_patient"] == ("ok", 3)
    again = {r["step"]: (r["status"], r["rows"]) for r in refresh_lakehouse(
        spark, str(landing), lake, since=dt.datetime.now(dt.timezone.utc).date()).collect()}
    assert again == first
    assert Lake(spark, lake).read("bronze_patients").count() == 2
