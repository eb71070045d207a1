"""Splitting delimited text and typing its fields without failing on dirty values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer after trimming spaces, and a plain decimal number. The
# patterns end in \z, which, unlike $, does not match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field (leading, inner, trailing)."""
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column, position: int) -> Column:
    """Zero-based field, NULL when the line is too short."""
    return F.get(parts, position)


def text_or_null(c: Column) -> Column:
    """Text verbatim, the empty string read as missing."""
    return F.nullif(c, F.lit(""))


def int_or_zero(c: Column, type_name: str = "int") -> Column:
    """Integer field: spaces trimmed, leading zeros allowed, anything else (or overflow) is 0."""
    t = F.trim(c)
    return F.coalesce(F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name)), F.lit(0).cast(type_name))


def int_or_null(c: Column, type_name: str = "bigint") -> Column:
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def decimal_or_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def decimal_or_zero(c: Column) -> Column:
    """Decimal field as double: spaces trimmed, anything that is not a plain number is 0."""
    return F.coalesce(decimal_or_null(c), F.lit(0.0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
