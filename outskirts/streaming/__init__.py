"""Structured Streaming jobs for incoming capture files and the live feed."""
