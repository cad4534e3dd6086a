"""Structured Streaming jobs that incrementally update stored tables.

Reports and ledger entries can arrive weeks late and must still be included, so no job uses a
watermark. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
