"""Structured Streaming layers: raw, clean and KPI streams, the quarantine and goal alerts."""
