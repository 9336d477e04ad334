"""Readers and writers: stored tables, raw responses and table snapshots."""
