"""Structured Streaming jobs over arriving error and DDL events."""
