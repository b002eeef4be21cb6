"""A linkable event history for research, without names, dates or delivered identifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.parsing import parse_date, utc_date
from vitalake.functions.privacy import keyed_pseudonym

OLDEST_AGE = 90  # higher ages are too rare to publish


def _events(rows: DataFrame, kind: str, visit: str, cost: str | None) -> DataFrame:
    day = parse_date if kind == "condition" else utc_date
    reason = F.col("REASONCODE") if cost else F.lit(None)
    return rows.select("PATIENT", F.col(visit).alias("visit"), F.lit(kind).alias("kind"), day("START").alias("start"), day("STOP").alias("stop"),
                       F.col("CODE").alias("code"), reason.cast("bigint").alias("reason_code"), (F.col(cost) if cost else F.lit(None)).cast("double").alias("cost"))


def _age(birth: Column, day: Column) -> Column:
    """Whole years from `birth` to `day`, null when `day` comes first."""
    to_come = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(birth), F.dayofmonth(birth))
    return F.when(birth <= day, F.year(day) - F.year(birth) - to_come.cast("int"))


def research_events(clean: DataFrame, encounters: DataFrame, conditions: DataFrame, medications: DataFrame, secret: str) -> DataFrame:
    """One row per event of a clean patient with a valid start, counted in days from the patient's first event.

    The first days come from a partial aggregate, so a patient with very many
    events is not gathered in one task.
    """
    events = reduce(DataFrame.unionByName, [
        _events(encounters, "encounter", "Id", "TOTAL_CLAIM_COST"), _events(conditions, "condition", "ENCOUNTER", None),
        _events(medications, "medication", "ENCOUNTER", "TOTALCOST")]).where(F.col("start").isNotNull())
    first = events.groupBy(F.col("PATIENT").alias("Id")).agg(F.min("start").alias("first"))
    subjects = clean.select("Id", "BIRTHDATE", F.col("GENDER").alias("gender")).join(first, "Id")
    age = _age(F.col("BIRTHDATE"), F.col("start"))
    return events.join(subjects, F.col("PATIENT") == F.col("Id")).select(
        keyed_pseudonym("PATIENT", secret).alias("subject"), keyed_pseudonym("visit", secret).alias("visit"), "kind",
        F.date_diff("start", "first").alias("day"), F.date_diff("stop", "start").alias("duration"), "code", "reason_code", "cost",
        F.when(age > OLDEST_AGE, OLDEST_AGE).otherwise(age).alias("age"), "gender")
