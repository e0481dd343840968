"""Zone-less time helpers.

All invoice times are wall-clock ``timestamp_ntz`` values, so nothing here
depends on the session time zone or on daylight-saving changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_text(value: str | datetime) -> str:
    """Text of a window bound, with fractions of a second where it has any."""
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    return value


def ntz(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal; built from text so no zone conversion applies."""
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``: 16 hours is 0, 24 hours is 1.

    Calendar-day differences (``datediff``) count midnights instead and are
    one too high for an evening purchase.
    """
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def month_start(ts: Column) -> Column:
    """Midnight on the first day of the month of ``ts``, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """Midnight of the date of ``ts``, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")
