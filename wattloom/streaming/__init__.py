"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark: market data corrections arrive weeks late and must not be dropped.
Micro-batch writes are idempotent, so restarting a job with the same home directory neither loses
nor duplicates rows. `queries.py` runs each job over all available data in a directory.
"""
