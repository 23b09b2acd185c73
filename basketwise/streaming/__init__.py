"""Structured Streaming jobs that update tables incrementally.

Sales may arrive months late and retries at any time, so no job drops late rows with a watermark. Unbounded state
is kept in the stored tables rather than in the executors' state store, and each micro-batch reads only the part
it needs. Every write is a single atomic commit and is idempotent when a batch is replayed.
"""
