"""Structured Streaming loaders for files that keep arriving in a folder."""
