"""Comma-joined id lists as clean integer arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.fields import INTEGER_PATTERN


def id_list(c: Column) -> Column:
    """Split on commas; drop empty and non-integer pieces; keep order and repeats.

    NULL stays NULL; a list with nothing left is an empty array.
    """
    pieces = F.transform(F.split(c, ",", -1),
                         lambda p: F.when(F.trim(p).rlike(INTEGER_PATTERN), F.trim(p).try_cast("bigint")))
    return F.filter(pieces, lambda x: x.isNotNull())
