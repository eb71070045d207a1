"""Action-time parsing and time-bucket keys. Times are UTC text with an unpadded hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'H' reads a one- or two-digit hour; keys are always written zero-padded.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
DATE_KEY_FORMAT = "yyyyMMdd"
HOUR_KEY_FORMAT = "yyyy-MM-dd_HH"
MINUTE_KEY_FORMAT = "yyyyMMddHHmm"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_action_time(c: Column) -> Column:
    """Timestamp of an action, NULL when missing or unreadable (session time zone UTC)."""
    return F.try_to_timestamp(c, F.lit(ACTION_TIME_FORMAT))


def time_keys(ts: Column) -> dict[str, Column]:
    return {
        "date_key": F.date_format(ts, DATE_KEY_FORMAT),
        "hour_key": F.date_format(ts, HOUR_KEY_FORMAT),
        "minute_key": F.date_format(ts, MINUTE_KEY_FORMAT),
    }
