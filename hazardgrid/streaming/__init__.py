"""Structured Streaming jobs. Each maintains a persisted table that survives restarts.

Reports arrive up to months late and device clocks are unreliable, so no job uses a watermark to
drop rows: the output is the same regardless of input order and batching.
"""
