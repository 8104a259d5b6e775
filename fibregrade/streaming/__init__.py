"""Structured Streaming jobs.

Each job's `start` takes input streams and an output folder, and resumes from the checkpoint in that
folder. State bounded by a watermark or by the number of devices is kept in Spark's state store.
Jobs that must never drop late data have unbounded state, so they store it in partitioned tables
and each micro-batch reads only the affected partitions.
"""
