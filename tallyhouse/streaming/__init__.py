"""Structured Streaming jobs over file sources.

Recent fills, open daily windows and current holdings are kept in Spark's state store, so the cost of a micro-batch
depends on its own size rather than on the stored history. A watermark evicts old state, but files can arrive
arbitrarily late, so rows behind the watermark are reconciled against the stored tables instead of being dropped. Batch
writes are idempotent, which together with checkpointing gives exactly-once semantics.
"""
