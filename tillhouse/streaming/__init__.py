"""Structured Streaming jobs for incoming files, purchases and lookup requests."""
