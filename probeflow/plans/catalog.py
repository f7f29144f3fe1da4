"""Every job of the package by name, for command-line use and the tests."""

from __future__ import annotations

from probeflow.plans import archive, delivery, events, feed, landings, merges, sketch, streams, visitors

JOBS = {
    "parse_probes": feed.parse_probes,
    "parse_rejects": feed.parse_rejects,
    "sensor_health": feed.sensor_health,
    "archive_feed": feed.archive_feed,
    "daily_visits": archive.daily_visits,
    "hourly_visits": archive.hourly_visits,
    "classify_dwell": archive.classify_dwell,
    "daily_traffic": archive.daily_traffic,
    "hourly_traffic": archive.hourly_traffic,
    "daily_dwell": archive.daily_dwell,
    "hourly_dwell": archive.hourly_dwell,
    "dwell_distribution": archive.dwell_distribution,
    "in_store_occupancy": archive.in_store_occupancy,
    "sensor_flows": archive.sensor_flows,
    "visitor_retention": archive.visitor_retention,
    "new_returning": archive.new_returning,
    "flag_new_devices": archive.flag_new_devices,
    "new_device_visits": archive.new_device_visits,
    "sensor_day_summary": archive.sensor_day_summary,
    "history_scan": archive.history_scan,
    "first_sightings": archive.first_sightings,
    "history_append": archive.history_append,
    "history_refresh": archive.history_refresh,
    "history_first_seen_correction": archive.history_first_seen_correction,
    "dwell_report_audit": archive.dwell_report_audit,
    "events_daily_dwell": events.events_daily_dwell,
    "events_daily_traffic": events.events_daily_traffic,
    "events_hourly_traffic": events.events_hourly_traffic,
    "events_new_returning": events.events_new_returning,
    "events_peak_daily_traffic": events.events_peak_daily_traffic,
    "events_peak_hourly_traffic": events.events_peak_hourly_traffic,
    "events_peak_daily_dwell": events.events_peak_daily_dwell,
    "events_peak_new_returning": events.events_peak_new_returning,
    "running_visit_state": feed.running_visit_state,
    "peak_daily_traffic": feed.peak_daily_traffic,
    "peak_hourly_traffic": feed.peak_hourly_traffic,
    "peak_daily_dwell": feed.peak_daily_dwell,
    "peak_new_returning": feed.peak_new_returning,
    "batch_dwell_rows": feed.batch_dwell_rows,
    "as_written_dwell_report": feed.as_written_dwell_report,
    "as_written_new_returning_report": feed.as_written_new_returning_report,
    "high_water_merge_traffic": merges.high_water_merge_traffic,
    "upsert_traffic_report": merges.upsert_traffic_report,
    "high_water_merge_hourly": merges.high_water_merge_hourly,
    "upsert_hourly_report": merges.upsert_hourly_report,
    "high_water_merge_dwell": merges.high_water_merge_dwell,
    "upsert_dwell_report": merges.upsert_dwell_report,
    "high_water_merge_new_returning": merges.high_water_merge_new_returning,
    "upsert_new_returning_report": merges.upsert_new_returning_report,
    "bloom_build": sketch.bloom_build,
    "bloom_probe": sketch.bloom_probe,
    "bloom_accuracy": sketch.bloom_accuracy,
    "new_returning_prefilter": sketch.new_returning_prefilter,
    "new_returning_approximate": sketch.new_returning_approximate,
    "stream_parse_probes": streams.stream_parse_probes,
    "stream_daily_visits": streams.stream_daily_visits,
    "stream_daily_traffic": streams.stream_daily_traffic,
    "stream_hourly_traffic": streams.stream_hourly_traffic,
    "stream_daily_dwell": streams.stream_daily_dwell,
    "stream_restart": streams.stream_restart,
    "live_after_backfill": streams.live_after_backfill,
    "weekly_landings": landings.weekly_landings,
    "stream_new_returning": streams.stream_new_returning,
    "stream_late_data": streams.stream_late_data,
    "stream_late_hourly": streams.stream_late_hourly,
    "stream_peak_daily_dwell": streams.stream_peak_daily_dwell,
    "stream_peak_new_returning": streams.stream_peak_new_returning,
    "stream_bloom_update": streams.stream_bloom_update,
    "jdbc_report_sink": delivery.jdbc_report_sink,
    "backfill_reports": delivery.backfill_reports,
    "repair_reports": delivery.repair_reports,
    "visitor_reach": visitors.visitor_reach,
    "staff_devices": visitors.staff_devices,
}
