"""Structured Streaming jobs: request answering, service ingestion, price upkeep, hourly volume."""
