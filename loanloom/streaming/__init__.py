"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive months late and must still be applied, so no job uses a watermark, and results
are independent of row order and batching. A job processes the available data, stops and returns its
table; rerun it with the same ``target`` to resume from its checkpoint, or see ``Pace``.
"""
