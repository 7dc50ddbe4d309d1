"""File sinks and their readers: date-partitioned tables, plain-text folders and Hadoop sequence files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as Parquet with one sub-folder per ``partition_col`` value.

    Dynamic partition overwrite replaces only the partitions present in ``df`` and leaves the
    other sub-folders untouched, so re-running one day rewrites that day alone. Every task
    writes its own rows into the matching sub-folders; there is deliberately no shuffle by the
    partition value, which would send a whole day to a single task.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as a folder of text files, one value per line.

    Lines end in ``\\n`` only, so a value holding a carriage return reads back whole.
    """
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder (split on ``\\n`` only) as column ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_sequence_file(pairs: DataFrame, path: str) -> None:
    """Write a (key string, value integer) DataFrame as a Hadoop sequence file of Writables.

    There is no DataFrame writer for sequence files, so the pairs go through the RDD API; keys
    become ``Text`` and integer values Hadoop integer Writables.
    """
    key, value = pairs.columns[:2]
    pairs.rdd.map(lambda r: (r[key], r[value])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Read a sequence file of (Text, integer Writable) pairs back into a DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, f"{key} string, {value} {value_type}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of the text files of a file, folder or glob."""
    return spark.read.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One (path, content) row per text file below a folder or glob, or of one file, each read whole."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def write_by_status(labeled: DataFrame, path: str) -> None:
    """Write labeled records as Parquet with one sub-folder per ``status``, ``valid`` and ``rejected``.

    Each task keeps a file of either status open. By default Spark would sort a task's rows by
    status first, which takes memory and spills in proportion to them.
    """
    conf, writers = labeled.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, "2")
    try:
        labeled.write.mode("overwrite").partitionBy("status").parquet(path)
    finally:
        conf.set(writers, before)


def write_with_quarantine(labeled: DataFrame, path: str) -> DataFrame:
    """Write labeled records (column ``status``) in one pass: valid rows to
    ``<path>/status=valid`` and rejected records, with their reason, to ``<path>/status=rejected``.
    Returns the valid rows as written."""
    write_by_status(labeled, path)
    return read_status(labeled, path, "valid")


def read_status(labeled: DataFrame, path: str, status: str) -> DataFrame:
    """Records of one status, none if nothing of it was written; ``labeled`` gives the columns."""
    return labeled.sparkSession.read.schema(labeled.schema).parquet(path).where(F.col("status") == status)
