"""Structured Streaming jobs that keep feed-derived tables current as feed files land."""
