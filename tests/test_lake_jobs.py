"""Merging new loads, changing columns, erasure, replay from quarantine and late files of a delivery, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.rows import  when
from vitalake.operators.disclosure import safe_groups
from vitalake.plans import jobs, runs
from vitalake.plans.evolving import ingest_evolving
from vitalake.plans.gold import refresh_fact
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import ENCOUNTERS


def day(rows):
    return rows.withColumn("ingest_date", F.to_date("delivered_at"))


FILES = [("a.csv", "Id,PATIENT,CODE\ne1,\"x, \"\"y\"\"\",7\n"), ("b.csv", "note,code,Id\n\"two\nlines\",8,e2\n,9,\"\"\n"), ("c.csv", "Id,PATIENT,CODE\ne3,,\n")]


@pytest.mark.parametrize("order", [FILES, FILES[::-1]])
def test_columns_may_change_between_files(spark, tmp_path, order):
    database = f"clinical_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    (tmp_path / "landing").mkdir()
    for name, content in order:  # each arrives after the files before it were loaded
        (tmp_path / "landing" / name).write_text(content)
        table = ingest_evolving(spark, str(tmp_path / "landing"), ENCOUNTERS, f"{database}.bronze_encounters", str(tmp_path / "bronze"))
    assert set(ENCOUNTERS.columns) < set(table.columns) and dict(table.dtypes)["CODE"] == "bigint"
    got = {tuple(r) for r in table.select("source_file", "Id", "PATIENT", "CODE", "note").collect()}
    assert got == {("a.csv", "e1", 'x, "y"', 7, None), ("b.csv", "e2", None, 8, "two\nlines"), ("b.csv", "", None, 9, None), ("c.csv", "e3", None, None, None)}
    assert table.count() == 4


def test_fixed_rows_leave_quarantine(spark, odd, tmp_path):
    held = runs.quarantine_patients(spark, odd, str(tmp_path))
    lake, total = Lake(spark, str(tmp_path)), jobs.inputs.feed(spark, odd, "patients").count()
    before = held.count()
    assert before + lake.read("screened_patients").count() == total
    assert runs.replay_quarantined(spark, str(tmp_path), held).exceptAll(held).count() == 0
    fixed = held.withColumn("CITY", F.trim("CITY"))
    only_padded = held.where("reasons = array('padded_city')").count()
    assert only_padded and runs.replay_quarantined(spark, str(tmp_path), fixed).count() == before - only_padded
    assert lake.read("screened_patients").count() == total - before + only_padded


def test_no_published_group_is_small(spark):
    rows = spark.createDataFrame([(a, b, 1.0) for a, b, n in (("x", "p", 5), ("x", "q", 2), ("x", None, 2), ("y", "p", 3), (None, "q", 1), (None, "r", 4))
                                  for _ in range(n)], "a string, b string, cost double")
    got = {tuple(r) for r in safe_groups(rows, (("a", "b"), ("a",), ()), ["cost"], least=4).collect()}
    assert got == {(3, "x", "p", 5, 5.0), (3, None, "r", 4, 4.0), (2, "x", None, 4, 4.0), (1, None, None, 4, 4.0)}
    assert safe_groups(rows, (("a", "b"), ()), ["cost"], least=18).count() == 0
