"""Row-level quality findings: the offending rows of each rule, and a quarantine list.

Each finder is a filter with one of the rule predicates of
`vitalake.functions.rules`, projected to the columns a data steward needs.
Finders never output identifier values except where the finding is about
the identifier's own format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions import rules
from vitalake.sources.feeds import LINEAGE



def padded_city_rows(df: DataFrame) -> DataFrame:
    """Rows whose CITY starts or ends with a space, with the city as delivered."""
    return df.where(rules.padded("CITY")).select("Id", "CITY", *LINEAGE)


def death_before_birth_rows(df: DataFrame) -> DataFrame:
    """Rows whose valid death date is strictly before their valid birth date."""
    return df.where(rules.death_before_birth()).select("Id", "BIRTHDATE", "DEATHDATE", *LINEAGE)


def bad_id_length_rows(df: DataFrame, n: int = rules.UUID_LENGTH) -> DataFrame:
    """Rows whose non-null Id is not 36 characters, with its length."""
    return df.where(rules.bad_length("Id", n)).select(
        "Id", F.length("Id").cast("int").alias("id_length"), *LINEAGE
    )


def ghost_rows(df: DataFrame) -> DataFrame:
    """Rows without Id, birth date and gender, with the few fields they do carry."""
    return df.where(rules.ghost()).select("FIRST", "LAST", "CITY", *LINEAGE)


def ssn_extract(df: DataFrame) -> DataFrame:
    """Each non-null SSN with its well-formed eleven characters, or '' when malformed."""
    return df.where(F.col("SSN").isNotNull()).select("Id", "SSN", rules.ssn_extract("SSN").alias("ssn_extracted"))


def ssn_format_violations(df: DataFrame) -> DataFrame:
    """Rows whose non-null SSN is malformed; the SSN itself is not output."""
    return df.where(rules.malformed_ssn("SSN")).select("Id", *LINEAGE)


# Rule names and predicates of the patient quarantine list, in name order.
PATIENT_RULES = [
    ("bad_birthdate", lambda: rules.unparsable_date("BIRTHDATE")),
    ("bad_deathdate", lambda: rules.unparsable_date("DEATHDATE")),
    ("bad_id_length", lambda: rules.bad_length("Id")),
    ("death_before_birth", lambda: rules.death_before_birth()),
    ("ghost", lambda: rules.ghost()),
    ("malformed_ssn", lambda: rules.malformed_ssn("SSN")),
    ("null_id", lambda: F.col("Id").isNull()),
    ("padded_city", lambda: rules.padded("CITY")),
]


def with_violations(df: DataFrame, column: str = "reasons") -> DataFrame:
    """Add the sorted array of broken rule names (empty when the row breaks none)."""
    flags = [F.when(F.coalesce(pred(), F.lit(False)), F.lit(name)) for name, pred in sorted(PATIENT_RULES)]
    return df.withColumn(column, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def patient_rule_violations(df: DataFrame) -> DataFrame:
    """Quarantine list: every patient row breaking at least one rule, with all rules it breaks."""
    flagged = with_violations(df)
    return flagged.where(F.size("reasons") > 0).select("Id", *LINEAGE, "reasons")


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, rows breaking some rule with their reasons)."""
    flagged = with_violations(df)
    return flagged.where(F.size("reasons") == 0).drop("reasons"), flagged.where(F.size("reasons") > 0)
