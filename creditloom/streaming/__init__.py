"""Structured Streaming jobs that incrementally update stored tables.

Records may be duplicated, out of order or months late, and none may be dropped, so no watermark can bound
in-memory state. State is stored in tables range-partitioned by key instead, and each micro-batch reads only
the partitions it affects. Outputs are stored the same way and contain each result row exactly once,
so any tool can read their files directly.
"""
