"""Batch jobs that publish tables. Each is safe to rerun, and a failed run changes nothing."""
