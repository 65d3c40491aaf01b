"""Structured Streaming loads of events and payments into stored tables."""
