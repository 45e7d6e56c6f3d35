"""Batch jobs that read files and write their results."""
