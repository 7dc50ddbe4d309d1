"""Readers and writers: Parquet tables, text corpora, JSON lines, topics, JDBC and catalog tables."""
