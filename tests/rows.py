"""Builders of small patient, encounter and medication frames for hand-written cases.

All values are made up for the tests: identifiers, names and numbers are
placeholders, not real people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

UTC = dt.timezone.utc


def when(day: int, hour: int = 3) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


ID_A = "a" * 8 + "-0000-0000-0000-" + "0" * 12
ID_B = "b" * 8 + "-0000-0000-0000-" + "0" * 12
ID_C = "c" * 8 + "-0000-0000-0000-" + "0" * 12
