"""Placement of rows in partitions: by key, by a fixed rule, and a rows-per-partition profile.

Placement matters where a downstream step relies on it (a writer producing one folder per
group, a co-located join); the rows themselves never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_key_mod(df: DataFrame, key: str, n: int) -> DataFrame:
    """Place each row in partition ``key mod n`` (non-negative), as a hash partitioner on integers does."""
    return df.repartitionById(n, F.pmod(F.col(key), F.lit(n)).cast("int"))


def partition_by_rule(df: DataFrame, route: Column, n: int) -> DataFrame:
    """Place each row in the partition number given by ``route`` (an int expression in 0..n-1)."""
    return df.repartitionById(n, route.cast("int"))


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def partition_profile(df: DataFrame) -> DataFrame:
    """(partition_id, rows) for every non-empty partition: a quick view of placement skew."""
    return with_partition_id(df).groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))


def rows_of_partition(df: DataFrame, index: int) -> DataFrame:
    """The rows currently placed in partition ``index``."""
    return df.where(F.spark_partition_id() == index)
