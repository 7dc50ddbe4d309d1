"""Ingestion parsers and reusable relational operators."""
