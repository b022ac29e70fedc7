"""Structured Streaming jobs.

These take the same arguments as the batch jobs, plus a ``Pace``. By default, a job processes
all available files, stops, and returns its table. When restarted with the same ``output``, it resumes
with newly arrived files, without losing or duplicating rows.
"""
