"""Structured Streaming jobs over the raw feed.

The jobs share the batch operators.  One stateful aggregation keeps the
visits (update mode, state in the checkpoint); each micro-batch merges the
changed visits into a date-partitioned visit table and recomputes the touched
dates of each report from that table, so reports always hold whole-date
totals and a replayed micro-batch rewrites the same rows.
"""
