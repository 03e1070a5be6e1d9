"""Batch jobs that operate on DataFrames and stores supplied by the caller."""
