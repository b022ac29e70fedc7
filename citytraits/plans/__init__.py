"""Batch jobs that compose operators over the input tables.

Every job takes a session and ``data`` (see ``sources.tables``) and returns a DataFrame. Jobs that
write results also take ``output``, a folder dedicated to that run: rerunning the job with the
same folder resumes it. If omitted, a new folder is created under ``spark.checkpoint.dir``.
"""
