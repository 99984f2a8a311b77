"""Structured Streaming jobs that incrementally update stored tables.

Results are independent of arrival order and micro-batch boundaries. Late events are always
processed, so no job uses a watermark.
"""
