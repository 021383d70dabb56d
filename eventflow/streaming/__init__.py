"""Structured Streaming jobs: the three-output order job and per-micro-batch
writers that are idempotent per batch id."""
