"""Readers with explicit schemas for the probe, history and report tables."""

from probeflow.sources.tables import (
    read_device_history,
    read_device_history_jdbc,
    read_probe_archive,
    read_probe_lines,
    read_report,
    table_path,
)
from probeflow.sources.events import probes_from_events, read_events

__all__ = [
    "probes_from_events",
    "read_device_history",
    "read_device_history_jdbc",
    "read_events",
    "read_probe_archive",
    "read_probe_lines",
    "read_report",
    "table_path",
]
