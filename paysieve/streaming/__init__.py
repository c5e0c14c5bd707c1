"""Structured Streaming jobs that update tables incrementally. None of them drops late data.

Each ``start_*`` function takes streams and an output folder and returns the running query. When restarted
on the same folder, the query resumes from its checkpoint without losing or duplicating input.
"""
