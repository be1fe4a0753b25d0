"""Structured Streaming jobs over follow events: edge ingest and a running triangle count."""
