"""Structured Streaming jobs.

Sources are file streams over a folder (new files are picked up as they land; the
offset log in the checkpoint fixes each micro-batch's files).  Sinks are idempotent
per micro-batch: ``foreachBatch`` writes each batch to its own partition
``batch_id=<n>`` with dynamic partition overwrite, so a batch re-run after a failure
replaces its own output and nothing is lost or repeated across restarts.
"""
