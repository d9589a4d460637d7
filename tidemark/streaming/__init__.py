"""Structured Streaming jobs over a folder of arriving recorder files."""
