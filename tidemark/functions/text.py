"""Byte and text functions for record keys and payloads, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes read as UTF-8: null stays null, each invalid sequence becomes U+FFFD.

    ``decode(..., 'UTF-8')`` would raise on bad bytes under ANSI mode; a cast to
    string followed by ``make_valid_utf8`` keeps every row.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8; null and empty bytes count as valid."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(True)).otherwise(F.is_valid_utf8(col.cast("string")))


def byte_length(c: str | Column) -> Column:
    """Length in bytes (null for null)."""
    return F.octet_length(_col(c))


def lower_hex(c: str | Column) -> Column:
    """Bytes as lower-case hex text (null for null)."""
    return F.lower(F.hex(_col(c)))


def decode_records(df, keep: list[str] | None = None):
    """Replace binary ``key`` and ``value`` with their UTF-8 text, keeping other columns."""
    cols = keep if keep is not None else df.columns
    return df.select(
        *[decode_utf8(c).alias(c) if c in ("key", "value") else F.col(c) for c in cols]
    )
