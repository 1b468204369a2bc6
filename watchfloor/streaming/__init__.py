"""Structured Streaming jobs.

Alerts can arrive days late and must never be dropped, so no job uses a watermark. This determines
where state is stored. Small state (one row per day, source system or analyst) uses Spark's state store.
State that grows with alert volume is kept in date-partitioned tables, and each micro-batch reads only
the partitions it affects.
"""
