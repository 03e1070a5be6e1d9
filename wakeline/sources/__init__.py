"""Readers and writers: CSV exports, change files, batch files, topics and stored tables."""
