"""Incremental ingest of deliveries as a stream, and standing searches over it."""
