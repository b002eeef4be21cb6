"""Quality rules over patient records, each a boolean Column.

A rule is a *violation predicate*: true for an offending row, false for a
clean one.  Filtering with it lists the offending rows; counting it with
``count_if`` gives their number in the same scan as other checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.parsing import parse_date
from vitalake.functions.text import is_padded

# A well-formed social security number: three, two and four ASCII digits
# joined by dashes.  One final line feed is accepted (a `$`-anchored pattern
# accepts it too, so values that passed earlier checks keep passing);
# nothing else may surround it.
SSN_PATTERN = r"^([0-9]{3}-[0-9]{2}-[0-9]{4})\n?\z"

UUID_LENGTH = 36


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_key(*cols: str) -> Column:
    """Some part of the key is null."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def bad_length(c: str | Column, n: int = UUID_LENGTH) -> Column:
    """Non-null value whose length in characters is not `n`."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & (F.length(c) != n), F.lit(False))


def ghost(cols: tuple[str, ...] = ("Id", "BIRTHDATE", "GENDER")) -> Column:
    """All of `cols` are null (an empty record that only carries noise)."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNull()
    return out


def padded(c: str | Column) -> Column:
    """Non-null value with a leading or trailing U+0020."""
    return F.coalesce(is_padded(c), F.lit(False))


def unparsable_date(c: str | Column) -> Column:
    """Non-null text that is not a valid ``YYYY-MM-DD`` date."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def death_before_birth(birth: str = "BIRTHDATE", death: str = "DEATHDATE") -> Column:
    """Both dates valid and the death date strictly earlier."""
    return F.coalesce(parse_date(death) < parse_date(birth), F.lit(False))


def extract_pattern(c: str | Column, pattern: str, group: int = 1) -> Column:
    """The `group` captured by `pattern` (Java regex), or the empty string when it does not match."""
    return F.regexp_extract(_col(c), pattern, group)


def violates_pattern(c: str | Column, pattern: str) -> Column:
    """Non-null value that `pattern` does not match (use ^ and \\z anchors for whole-value shapes)."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~c.rlike(pattern), F.lit(False))


def ssn_extract(c: str | Column) -> Column:
    """The eleven-character SSN when well formed, else the empty string (null stays null)."""
    return extract_pattern(c, SSN_PATTERN, 1)


def malformed_ssn(c: str | Column = "SSN") -> Column:
    """Non-null SSN that is not well formed."""
    return violates_pattern(c, SSN_PATTERN)
