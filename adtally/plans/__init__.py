"""Batch jobs that keep stored tables up to date. Each run is atomic and safe to retry."""
