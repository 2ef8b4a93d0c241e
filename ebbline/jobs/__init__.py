"""Batch jobs. Each reads from the given paths, writes tables to a directory, and can be rerun."""
