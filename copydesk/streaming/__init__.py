"""Streaming jobs that update tables incrementally.

Rows can arrive months late and must not be dropped, so no watermarks are used. Jobs that need one small record per
key use Spark's state store. Jobs that need the full history keep it in a Parquet table, excluding article bodies.
All writes are idempotent, so replaying a batch after a restart has no effect.
"""
