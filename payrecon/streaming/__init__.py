"""Structured Streaming versions of the continuous jobs.

Sources are file streams over the table folders.  Sinks are idempotent:
each micro-batch appends only rows whose key the target does not already
hold, and a job's output is committed atomically per batch, so a retried or
restarted batch adds nothing twice.
"""
