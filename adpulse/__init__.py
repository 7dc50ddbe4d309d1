"""adpulse: clickstream and ad-click analytics on Spark DataFrames and Structured Streaming.

Jobs take a SparkSession and the folder holding the raw tables (one Parquet table per source,
named ``<table>.parquet``) and return a DataFrame. The building blocks live in:

* ``adpulse.sources``   - readers and writers for tables, text corpora, topics, JDBC and catalogs
* ``adpulse.functions`` - column expressions (line cutting, word splitting, share remarks, UTC dates)
* ``adpulse.operators`` - ingestion/validation of raw logs and reusable relational operators
* ``adpulse.plans``     - batch reports over the click log, the ad topic, the corpus and people
* ``adpulse.streaming`` - Structured Streaming jobs over the ad-click topic and the corpus
"""

__version__ = "0.1.0"
