"""IPv4 text to number, for range lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits, nothing else.
DOTTED_QUAD = r"^[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}\z"


def ip_to_number(ip: Column) -> Column:
    """a*16777216 + b*65536 + c*256 + d for a well-formed dotted quad, else NULL.

    Built from Spark expressions only, so it runs inside generated code.
    """
    octets = [F.get(F.split(ip, r"[.]", -1), i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(DOTTED_QUAD) & in_range, value)
