"""Drill-down reports that run each refresh step separately over the full source tables.

When a provider disputes a metric, use these to trace which step dropped a row or changed a
value. They call the same operators and functions as the refresh job.
"""
