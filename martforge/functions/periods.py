"""Period filters on local purchase time that still reach the Parquet scan.

A filter on ``convert_timezone(...)`` cannot be pushed into a Parquet scan,
so every local-period filter is paired with a slightly wider range on the
stored UTC column. The wide range is implied by the exact one (no zone is
more than a day away from UTC), so it never changes the result; it only
lets row groups outside the period be skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from martforge.functions.rules import LOCAL_TZ, to_local


def ntz(value) -> Column:
    """A naive timestamp literal from 'YYYY-MM-DD[ HH:MM:SS]' or a date/datetime."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast(TimestampNTZType())


def _shift(value, days: int) -> str:
    base = dt.datetime.fromisoformat(str(value))
    return (base + dt.timedelta(days=days)).isoformat(sep=" ")


def in_local_period(ts_utc: Column, start, end, tz: str = LOCAL_TZ) -> Column:
    """True when the local time of a naive UTC timestamp lies in [start, end)."""
    local = to_local(ts_utc, tz)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts_utc >= ntz(_shift(start, -1))) & (local >= ntz(start))
    if end is not None:
        cond = cond & (ts_utc < ntz(_shift(end, 1))) & (local < ntz(end))
    return cond
