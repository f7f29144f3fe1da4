"""Field extraction and validation of raw feed lines.

A line is ``sensor<TAB>yyyy-MM-dd HH:mm:ss<TAB>device<TAB>rssi``.  Fields are
split on tab without trimming; ids are kept verbatim.  The time field must
start with a calendar date, one space or ``T``, and a clock time; anything
after those 19 characters (fractions, zones) is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from probeflow.functions.time import utc_timestamp_from_parts

FIELD_SEPARATOR = "\t"
# The first 19 characters of an accepted time field.
STAMP_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
# A signal field after trimming white space.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
SURROUNDING_SPACE = r"^\s+|\s+$"


def split_fields(value) -> Column:
    """All tab-separated fields, trailing empty ones included."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, FIELD_SEPARATOR, -1)


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _stamp_parts(stamp: Column):
    shaped = F.coalesce(stamp.rlike(STAMP_PREFIX), F.lit(False))
    year = F.substring(stamp, 1, 4).try_cast("int")
    month = F.substring(stamp, 6, 2).try_cast("int")
    day = F.substring(stamp, 9, 2).try_cast("int")
    hour = F.substring(stamp, 12, 2).try_cast("int")
    minute = F.substring(stamp, 15, 2).try_cast("int")
    second = F.substring(stamp, 18, 2).try_cast("int")
    valid = (
        shaped
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
    )
    return valid, (year, month, day, hour, minute, second)


def stamp_is_valid(stamp: Column) -> Column:
    """Whether a time field starts with a valid ``yyyy-MM-dd[ T]HH:mm:ss``.
    Validation is integer arithmetic on the fixed positions (calendar months,
    leap years, 00-23 hours, 00-59 minutes and seconds), with no date-format
    parsing per line."""
    return _stamp_parts(stamp)[0]


def stamp_timestamp(stamp: Column) -> Column:
    """UTC TIMESTAMP of a time field, or null unless :func:`stamp_is_valid`."""
    valid, (year, month, day, hour, minute, second) = _stamp_parts(stamp)
    return F.when(valid, utc_timestamp_from_parts(F.make_date(year, month, day), hour, minute, second))


def signal_strength(field: Column) -> Column:
    """The signal field read as INT after trimming white space; null when
    missing, not an integer, or out of INT range."""
    trimmed = F.regexp_replace(field, SURROUNDING_SPACE, "")
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
