"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import ensure_rdd_checkpoint_dir, new_work_dir

#: Rows of a few numbers each that may be sent to every executor, about 10 MB.
BROADCAST_ROWS = 150_000


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete a query's shuffle files when the query ends, not when the driver collects its garbage."""
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, where it outlives lost executors."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    with _shuffles_dropped(df.sparkSession):
        # A frame keeps the settings under which it was made, so a new one is stored.
        return df.select("*").checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written as a table into the shared folder and read again, for the rounds of a loop.

    A checkpoint hands on Spark's estimate of its size. Joins multiply the estimates of both sides,
    so over the rounds it becomes a number of so many digits that planning takes longer than the
    work. A table has its true size, by which Spark also chooses how to join it.
    """
    path = new_work_dir(df.sparkSession, "rounds")
    with _shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A settled frame of narrow rows, marked for broadcasting if it has at most ``rows`` rows.

    A larger one is left as it is, and a join with it shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` begins so."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name = "_" + name
    return name
