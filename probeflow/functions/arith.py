"""Integer arithmetic with the truncation rules of the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator) -> Column:
    """Integral division truncated toward zero (SQL ``div``); null on null input."""
    d = denominator if isinstance(denominator, Column) else F.lit(denominator)
    return F.call_function("div", numerator, d)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """``numerator div denominator``, or 0 when the denominator is 0 or null."""
    return F.coalesce(int_div(numerator, F.nullif(denominator, F.lit(0))), F.lit(0).cast("long"))


def counted_if(condition: Column) -> Column:
    """Number of rows of a group where ``condition`` holds, as BIGINT."""
    return F.count_if(condition).cast("long")
