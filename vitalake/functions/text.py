"""Text standardization.

Only the space character U+0020 is trimmed: tabs and U+00A0 are content,
not padding.  Upper and lower casing follow Unicode rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 characters; null stays null."""
    return F.btrim(_col(c), F.lit(" "))


def upper_trim(c: str | Column) -> Column:
    """Upper-case, then strip surrounding spaces; null stays null."""
    return strip_spaces(F.upper(_col(c)))


def upper_trim_default(c: str | Column, default: str) -> Column:
    """As `upper_trim`, but a null becomes `default`; an empty value stays empty."""
    return F.coalesce(upper_trim(c), F.lit(default))


def lower_trim(c: str | Column) -> Column:
    """Lower-case, then strip surrounding spaces; used for category codes such as encounter class."""
    return strip_spaces(F.lower(_col(c)))


def is_padded(c: str | Column) -> Column:
    """True when a non-null value begins or ends with U+0020; null for a null value."""
    c = _col(c)
    return c.startswith(" ") | c.endswith(" ")
