"""Structured Streaming versions of the nightly load and of the refit after each load."""
