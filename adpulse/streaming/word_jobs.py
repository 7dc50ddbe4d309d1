"""Streaming word counts over a corpus whose files arrive over time (one row per file)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.corpus import words_of
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.streaming.ad_jobs import _start, _upsert_handler, _write_partition
from adpulse.streaming.sources import CORPUS_SCHEMA, run_available, table_stream
from adpulse.streaming.state import VersionedTable


def corpus_stream(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, source or tables.table_glob(tables_dir, tables.TEXT_FILES), CORPUS_SCHEMA, max_files_per_trigger)


def stream_running_word_count(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running total of every word over all files seen so far; words never expire.

    The state store keeps one count per word (partitioned across tasks by word and kept in the
    checkpoint, so a restart resumes it). Each batch stores the absolute totals of the words it
    changed; the final table equals the batch word count over the same files.
    """
    work_dir = work_dir or new_work_dir(spark, "stream_running_word_count")
    words = words_of(corpus_stream(spark, tables_dir, source, max_files_per_trigger))
    running = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = VersionedTable(f"{work_dir}/word_totals", ["word"], ["n"], "word string, n bigint")
    run_available(_start(running, work_dir, _upsert_handler(table, ["word", "n"]), output_mode="update"))
    return table.read(spark)


def _batch_counts(path: str, batch: DataFrame, batch_id: int) -> None:
    _write_partition(words_of(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n")), path, batch_id)


def stream_word_count_per_batch(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Word counts of each micro-batch on its own (totals reset every batch), tagged by batch_id."""
    work_dir = work_dir or new_work_dir(spark, "stream_word_count_per_batch")
    files = corpus_stream(spark, tables_dir, source, max_files_per_trigger)
    run_available(_start(files, work_dir, partial(_batch_counts, f"{work_dir}/batch_counts")))
    return spark.read.parquet(f"{work_dir}/batch_counts").select("batch_id", "word", "n")
