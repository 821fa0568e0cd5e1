"""Restartable Structured Streaming versions of the member jobs.

Member state (unique emails, onboarded members) never expires, so a
watermark cannot bound it.  Each micro-batch is handled with ``foreachBatch``
against durable state kept as Parquet tables partitioned by batch id: batch
``n`` reads only what batches before ``n`` wrote and overwrites only its own
partitions, so a retried batch is harmless and a restart resumes from the
streaming checkpoint.
"""
