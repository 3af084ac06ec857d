"""Structured Streaming jobs that incrementally update stored tables.

Log lines can arrive days late and must never be dropped, so no watermark could safely evict Spark's
state. The jobs keep their state in the stored tables instead, partitioned so that each batch reads and
rewrites only the affected partitions.
"""
