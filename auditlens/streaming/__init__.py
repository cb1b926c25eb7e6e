"""Keeping the usage model current from a log that lands in batches or as a stream.

Every merge here is idempotent: applying a batch twice, or again after a stop
inside it, leaves the stored tables unchanged. That makes the streaming jobs
exactly-once in effect on top of Spark's at-least-once ``foreachBatch``.
"""
