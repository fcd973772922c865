"""Structured Streaming loads of the JSON Lines landing."""
