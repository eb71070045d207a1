"""Records packed as 'key=value|key=value' text, the exchange format of the session jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_fields(pairs: Sequence[tuple[str, Column]], sep: str = "|") -> Column:
    """'k1=v1|k2=v2...' in the given key order; a NULL value is written as empty text."""
    return F.concat_ws(sep, *[F.concat(F.lit(f"{key}="), F.coalesce(value.cast("string"), F.lit("")))
                              for key, value in pairs])


def unpack_field(packed: Column, key: str, sep: str = "|") -> Column:
    """Value of ``key``: the first piece whose text before '=' is ``key`` wins.

    An empty value, a missing key or a piece without '=' gives NULL.
    """
    pieces = F.split(packed, "[" + sep + "]" if len(sep) == 1 else sep, -1)
    first = F.get(F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.lit(key)), 0)
    value = F.when(first.contains("="), F.substr(first, F.lit(len(key) + 2)))
    return F.nullif(value, F.lit(""))


def repack_fields(packed: Column, updates: dict[str, Column], sep: str = "|") -> Column:
    """Replace the values of keys already present in a packed record; order is kept, no key is added."""
    pieces = F.split(packed, "[" + sep + "]" if len(sep) == 1 else sep, -1)

    def replace(piece: Column) -> Column:
        key = F.substring_index(piece, "=", 1)
        out = piece
        for name, value in updates.items():
            out = F.when(piece.contains("=") & (key == F.lit(name)),
                         F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))).otherwise(out)
        return out

    return F.array_join(F.transform(pieces, replace), sep)
