"""Batch jobs that write their output to files."""
