"""Structured Streaming jobs and their replay-safe sinks."""
