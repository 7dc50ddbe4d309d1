"""Stream sources and run helpers.

The ad-click topic is read either from a message broker (``format("kafka")`` with the broker's
options) or, for replays and tests, from Parquet files that hold the same record layout
(topic, partition, offset, timestamp, key, value). Either way the stream carries the broker
columns, so the decoding in :func:`adpulse.operators.ingest.parse_click_records` is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpulse.sources import tables

TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
CORPUS_SCHEMA = "path string, content string"
LINE_SCHEMA = "value string"


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of topic records from a broker (``kafka_options``) or from record files (``path``)."""
    if kafka_options:
        stream = spark.readStream.format("kafka").options(**kafka_options).load()
        return stream.select("topic", "partition", "offset", "timestamp", "key", "value")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def click_topic_of(tables_dir: str) -> str:
    return tables.table_glob(tables_dir, tables.AD_CLICK_MESSAGES)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``trigger(availableNow=True)`` has drained its backlog.

    It processes everything available at start, commits every batch to its checkpoint and then
    stops by itself; failures surface here.
    """
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of text lines (column ``value``) from files arriving under ``path``.

    Lines end in ``\\n`` only; a carriage return before it stays part of the line.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
