"""Batch jobs that read tables, apply operators and publish their results atomically."""
