"""Structured Streaming jobs: file drops cleaned once per file name, and
per-key snapshots merged batch by batch.

Every job reads a file source with a checkpoint, runs ``foreachBatch`` with
idempotent writes (outputs keyed by file name or batch id, progress recorded
last) and stops when the available input is consumed, so it can run as a
scheduled job that resumes where the last run ended.
"""
