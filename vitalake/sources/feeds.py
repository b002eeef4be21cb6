"""The four raw clinical feeds: declared columns, keys and date columns.

Each feed arrives as monthly files.  The delivered columns are declared
here once, so readers never guess types (a ZIP such as ``02134`` stays
text) and every load of a feed has the same schema.  Two lineage columns
describe each delivery: ``source_file`` (the delivered file name) and
``delivered_at`` (when that file arrived, which is the version order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class Feed:
    """A raw feed: its name, delivered columns, natural key and business date columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


PATIENTS = Feed(
    "patients",
    _schema(
        ("Id", S), ("BIRTHDATE", S), ("DEATHDATE", S), ("SSN", S), ("DRIVERS", S), ("PASSPORT", S),
        ("PREFIX", S), ("FIRST", S), ("LAST", S), ("SUFFIX", S), ("MAIDEN", S), ("MARITAL", S),
        ("RACE", S), ("ETHNICITY", S), ("GENDER", S), ("BIRTHPLACE", S), ("ADDRESS", S), ("CITY", S),
        ("STATE", S), ("COUNTY", S), ("ZIP", S), ("LAT", D), ("LON", D),
        ("HEALTHCARE_EXPENSES", D), ("HEALTHCARE_COVERAGE", D),
    ),
    key=("Id",),
    date_columns=("BIRTHDATE", "DEATHDATE"),
    identifiers=("SSN", "DRIVERS", "PASSPORT"),
    measures=("LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE"),
)

ENCOUNTERS = Feed(
    "encounters",
    _schema(
        ("Id", S), ("START", S), ("STOP", S), ("PATIENT", S), ("ORGANIZATION", S), ("PROVIDER", S),
        ("PAYER", S), ("ENCOUNTERCLASS", S), ("CODE", L), ("DESCRIPTION", S),
        ("BASE_ENCOUNTER_COST", D), ("TOTAL_CLAIM_COST", D), ("PAYER_COVERAGE", D),
        ("REASONCODE", L), ("REASONDESCRIPTION", S),
    ),
    key=("Id",),
    time_columns=("START", "STOP"),
    measures=("BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"),
)

CONDITIONS = Feed(
    "conditions",
    _schema(
        ("START", S), ("STOP", S), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L), ("DESCRIPTION", S),
    ),
    key=("PATIENT", "CODE", "START"),
    date_columns=("START", "STOP"),
)

MEDICATIONS = Feed(
    "medications",
    _schema(
        ("START", S), ("STOP", S), ("PATIENT", S), ("PAYER", S), ("ENCOUNTER", S), ("CODE", L),
        ("DESCRIPTION", S), ("BASE_COST", D), ("PAYER_COVERAGE", D), ("DISPENSES", L),
        ("TOTALCOST", D), ("REASONCODE", L), ("REASONDESCRIPTION", S),
    ),
    time_columns=("START", "STOP"),
    measures=("BASE_COST", "PAYER_COVERAGE", "DISPENSES", "TOTALCOST"),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (PATIENTS, ENCOUNTERS, CONDITIONS, MEDICATIONS)}

SOURCE_FILE = "source_file"
DELIVERED_AT = "delivered_at"
LINEAGE = (SOURCE_FILE, DELIVERED_AT)


def record_key(feed: Feed) -> tuple[str, ...]:
    """The columns identifying a record: the natural key, or every delivered column when there is none."""
    return feed.key or tuple(feed.columns)


def load_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored history of one feed (every delivered row with its lineage) from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
