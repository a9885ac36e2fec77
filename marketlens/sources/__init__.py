"""Schemas, readers and writers, feed ingestion and replay of nightly loads."""
