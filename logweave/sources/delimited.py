"""Delimited text records: split lines, pick fields by position, name and type them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import (decimal_or_zero, field, int_or_null, int_or_zero, split_fields,
                                       text_or_null)
from logweave.sources.tables import scan_text

# Field kinds: text (empty -> NULL), raw (verbatim), int/long (bad -> 0), int?/long? (bad -> NULL),
# decimal (bad -> 0.0).
_KINDS = {
    "text": text_or_null,
    "raw": lambda c: c,
    "int": lambda c: int_or_zero(c, "int"),
    "long": lambda c: int_or_zero(c, "bigint"),
    "int?": lambda c: int_or_null(c, "int"),
    "long?": lambda c: int_or_null(c, "bigint"),
    "decimal": decimal_or_zero,
}


def parse_delimited(lines: DataFrame, sep: str, fields: Mapping[str, tuple[int, str]],
                    min_fields: int | None = None, line_col: str = "line") -> DataFrame:
    """Typed columns from delimited lines; ``fields`` maps name to (position, kind).

    Separators are literal, empty fields are kept, and lines with fewer fields than
    ``min_fields`` (default: enough for the highest position) are dropped.
    """
    guard = max(min_fields or 0, max(pos for pos, _ in fields.values()) + 1)
    parts = split_fields(line_col, sep)
    return (lines.where(F.size(parts) >= guard)
            .select(*[_KINDS[kind](field(parts, pos)).alias(name) for name, (pos, kind) in fields.items()]))


def scan_delimited(spark: SparkSession, path: str, sep: str, fields: Mapping[str, tuple[int, str]],
                   min_fields: int | None = None) -> DataFrame:
    """Read text files (plain or compressed) and type their delimited fields."""
    return parse_delimited(scan_text(spark, path), sep, fields, min_fields)


def coerce_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type dirty numeric text columns in place: ``types`` maps column to 'int', 'long' or 'decimal'."""
    return df.withColumns({c: _KINDS[kind](F.col(c).cast("string")) for c, kind in types.items()})
