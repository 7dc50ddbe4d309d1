"""Data files of a stored table: a report of their sizes, and merging many small ones into few."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.session import new_work_dir


def read_by(spark: SparkSession, folder: str, by: str) -> DataFrame:
    """A Parquet table with one sub-folder per value of ``by``, these values as the text they are stored as."""
    schema = spark.read.parquet(folder).schema
    fields = [StructField(by, StringType()) if f.name == by else f for f in schema]
    return spark.read.schema(StructType(fields)).parquet(folder)


def data_files(spark: SparkSession, folder: str, by: str) -> DataFrame:
    """One row per data file with rows: (file, ``by``, n_rows, n_bytes).

    ``file`` is the path within the folder. Rows are counted without reading a column, so the
    report costs little more than the files' footers.
    """
    at = F.substring_index("_metadata.file_path", "/", -2)
    file = F.url_decode(F.replace(at, F.lit("+"), F.lit("%2B")))
    sized = read_by(spark, folder, by).select(file.alias("file"), by, F.col("_metadata.file_size").alias("n_bytes"))
    return sized.groupBy("file", by, "n_bytes").agg(F.count(F.lit(1)).alias("n_rows")).select("file", by, "n_rows", "n_bytes")


def _checksums(rows: DataFrame, by: str) -> DataFrame:
    """Rows and the sum of their hashes for each value of ``by``; the order and files of rows don't matter."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"), total.alias("checksum"))


def merge_files(spark: SparkSession, folder: str, by: str, rows_per_file: int = 1_000_000, target: str | None = None) -> tuple[str, DataFrame]:
    """Write a table anew in few files: 1 + r div ``rows_per_file`` at most for a value of ``by`` with r rows.

    Returns the new folder, by default a fresh one, and one row per value: (``by``, n_rows,
    files_before, files_after). The old folder is only read: readers that are at work go on
    undisturbed, and it may be given up once this function has returned. Before that, row counts and
    checksums of both are compared, and a difference raises an error. Nobody may append meanwhile.
    """
    target = target or new_work_dir(spark, "merged_files")
    rows = read_by(spark, folder, by)
    before = data_files(spark, folder, by).groupBy(by).agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("files_before"))
    sizes = before.select(F.col(by).alias("_value"), (F.expr(f"n_rows div {rows_per_file}") + 1).alias("_files"))
    # A row's place in its old file decides its new one, so that a task that runs again sends it the same way.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = rows.select(*rows.columns, place.alias("_place")).join(sizes, F.col(by).eqNullSafe(F.col("_value")))
    placed = placed.repartition(by, F.pmod("_place", "_files"))
    placed.select(*rows.columns).write.partitionBy(by).parquet(target)

    old, new = _checksums(rows, by), _checksums(read_by(spark, target, by).select(*rows.columns), by)
    changed = old.exceptAll(new).union(new.exceptAll(old)).take(1)
    if changed:
        raise RuntimeError(f"{target} does not hold the rows of {folder} where {by} is {changed[0][0]}; keep the old files")
    after = data_files(spark, target, by).groupBy(by).agg(F.count(F.lit(1)).alias("files_after"))
    report = before.join(after.withColumnRenamed(by, "_value"), F.col(by).eqNullSafe(F.col("_value")))
    return target, report.select(by, "n_rows", "files_before", "files_after")
