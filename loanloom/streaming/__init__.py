"""Structured Streaming jobs that update tables incrementally as files arrive.

Feeds deliver duplicates and rows that are days late, and each record must be counted exactly once.
A watermark would drop late rows, and operator state without one would grow unbounded. Most streams
here therefore keep their state in their output tables: each micro-batch reads only the affected
date or ID range partitions and commits its changes atomically. Batches are idempotent, so
restarting from the checkpoint is safe wherever the last run stopped.
"""
