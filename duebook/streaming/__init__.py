"""Structured Streaming versions of the jobs.

Corrections can arrive years late and duplicates after any delay, so no query sets a watermark or
drops late data. Each resumes from its checkpoint with exactly-once results.
"""
