"""Structured Streaming counterparts of the batch jobs.

Sources can restate bars of any age, so no job sets a watermark or drops late data, and results are
independent of arrival order. A job restarted from the same checkpoint location resumes where it
stopped, without data loss or duplicates.
"""
