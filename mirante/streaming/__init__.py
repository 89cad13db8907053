"""Structured Streaming jobs.

Every job merges its micro-batches into stored tables using idempotent, order-independent rules. Late data is never
dropped, and replaying a batch after a failure does not change the result.
"""
