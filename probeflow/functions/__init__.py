"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from probeflow.functions.arith import counted_if, int_div, safe_div
from probeflow.functions.time import (
    epoch_seconds,
    utc_date,
    utc_hour,
    utc_timestamp_from_local,
    utc_timestamp_from_parts,
    whole_minutes_between,
)

__all__ = [
    "counted_if",
    "epoch_seconds",
    "int_div",
    "safe_div",
    "utc_date",
    "utc_hour",
    "utc_timestamp_from_local",
    "utc_timestamp_from_parts",
    "whole_minutes_between",
]
