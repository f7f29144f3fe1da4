"""Time arithmetic in UTC that does not depend on the session time zone.

Dates and hours are derived from epoch seconds with integer arithmetic, so a
job gives the same visit dates whatever ``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from probeflow.functions.arith import int_div

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC of a TIMESTAMP."""
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    secs = epoch_seconds(ts)
    days = int_div(secs - F.pmod(secs, F.lit(SECONDS_PER_DAY)), SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts) -> Column:
    """The UTC clock hour (0-23) of a TIMESTAMP."""
    return int_div(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)), SECONDS_PER_HOUR).cast("int")


def utc_timestamp_from_parts(day, hour, minute, second) -> Column:
    """TIMESTAMP of a DATE plus clock fields, read as UTC."""
    secs = (
        F.unix_date(_col(day)).cast("long") * F.lit(SECONDS_PER_DAY)
        + _col(hour).cast("long") * F.lit(SECONDS_PER_HOUR)
        + _col(minute).cast("long") * F.lit(60)
        + _col(second).cast("long")
    )
    return F.timestamp_seconds(secs)


def utc_timestamp_from_local(ts_ntz) -> Column:
    """A TIMESTAMP_NTZ wall-clock value read as UTC, truncated to the second."""
    c = _col(ts_ntz)
    return utc_timestamp_from_parts(F.to_date(c), F.hour(c), F.minute(c), F.second(c))


def whole_minutes_between(first, last) -> Column:
    """Minutes from ``first`` to ``last``, integer-divided and truncated toward zero
    (59 s -> 0, 60 s -> 1, 599 s -> 9, -61 s -> -1)."""
    return int_div(epoch_seconds(last) - epoch_seconds(first), 60)
