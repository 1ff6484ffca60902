"""Structured Streaming jobs that keep tables current as updates arrive."""
