"""Structured Streaming jobs: continuous ingest, per-agent running features,
latest snapshots and scoring of arriving samples."""
