"""Structured Streaming jobs: ad-click blacklist, daily totals, windowed views, ingestion and
running word counts, with replay-safe state tables."""
