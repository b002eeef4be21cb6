"""Masking of personal identifiers, as an alternative to dropping them.

Null stays null in every mask; an empty string is masked like any value.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

SSN_MASK_PREFIX = "***-**-"
REDACTED = "[REDACTED]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_last_four(c: str | Column, prefix: str = SSN_MASK_PREFIX) -> Column:
    """`prefix` followed by the last four characters (all of them when shorter)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.right(c, F.lit(4))))


def redact(c: str | Column, token: str = REDACTED) -> Column:
    """A fixed token in place of any non-null value."""
    c = _col(c)
    return F.when(c.isNotNull(), F.lit(token))


def salted_sha256(c: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of `salt` followed by the value."""
    c = _col(c)
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), c), 256))


def keyed_pseudonym(c: str | Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of the value: the same for equal values, and out of reach without `secret`."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, _col(c).cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)
