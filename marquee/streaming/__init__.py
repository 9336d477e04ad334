"""Structured Streaming loads: pages and detail responses processed as they land."""
