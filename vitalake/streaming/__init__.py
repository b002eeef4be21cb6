"""Structured Streaming jobs: file-stream bronze ingest, streaming upsert, late-aware daily counts."""
