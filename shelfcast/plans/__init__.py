"""Batch jobs that take input tables and paths, run transformations and write their outputs."""
