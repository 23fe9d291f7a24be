"""Structured Streaming jobs.

Each job starts and returns a query. By default it processes all available data and stops; with
``every="1 minute"`` it keeps running on that trigger interval. When restarted with the same state
directory, it resumes from its checkpoint. Late data is always accepted, so there are no watermarks.
"""
