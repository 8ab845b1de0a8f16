"""Structured Streaming jobs.

Each job is a class that owns one directory for its tables and checkpoints. ``start`` takes a streaming DataFrame and
returns the active queries. By default they process all available data and stop; with ``every="1 minute"`` they keep
running on that trigger interval. A job restarted on the same directory resumes from its checkpoints with
exactly-once semantics.
"""
