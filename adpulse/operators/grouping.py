"""Keyed and bucketed aggregates with exact, layout-independent answers.

Results that the classic key-value APIs derive from physical partitions (a maximum per
partition, a sum of per-partition maxima) are computed here over an explicit ``bucket`` column,
so they do not change when a cluster splits the data differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_max(value: str, zero: int = 0) -> Column:
    """Maximum of a group where the ``zero`` value takes part (an all-negative group gives 0)."""
    return F.greatest(F.max(value), F.lit(zero))


def max_per_bucket(df: DataFrame, bucket: str, value: str) -> DataFrame:
    """(bucket, max) per bucket."""
    return df.groupBy(bucket).agg(F.max(value).alias("max"))


def collect_bucket(df: DataFrame, bucket: str, value: str) -> DataFrame:
    """(bucket, values) with each bucket's values sorted; meant for buckets of bounded size."""
    return df.groupBy(bucket).agg(F.sort_array(F.collect_list(value)).alias("values"))


def sum_of_bucket_max(df: DataFrame, bucket: str, value: str) -> DataFrame:
    """One row: the sum over buckets of each bucket's maximum."""
    return max_per_bucket(df, bucket, value).agg(F.sum("max").alias("total"))


def aggregate_two_level(df: DataFrame, keys: Sequence[str], bucket: str, value: str, zero: int = 0) -> DataFrame:
    """Per key, the sum over its buckets of ``max(zero, max(value))`` within the bucket.

    Two partial/final aggregates: (key, bucket) maxima first, then their sum per key.
    """
    per_bucket = df.groupBy(*keys, bucket).agg(fold_max(value, zero).alias("m"))
    return per_bucket.groupBy(*keys).agg(F.sum("m").alias(value))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """Per key of either side: the sorted values of each side; a missing side gives ``[]``.

    Each side is collected per key before the join, so the join sees one row per key and side.
    Keys compare null-safely, as the key-value API does.
    """
    lv = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias("left_values"))
    rv = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias("right_values"))
    joined = lv.join(rv, lv[key].eqNullSafe(rv[key]), "full_outer")
    empty_l = F.array().cast(lv.schema["left_values"].dataType)
    empty_r = F.array().cast(rv.schema["right_values"].dataType)
    return joined.select(
        F.coalesce(lv[key], rv[key]).alias(key),
        F.coalesce("left_values", empty_l).alias("left_values"),
        F.coalesce("right_values", empty_r).alias("right_values"),
    )


def frequency_map(df: DataFrame, value: str) -> DataFrame:
    """One row holding a ``map<value, count>``; for value domains of bounded size.

    The counting itself is a distributed aggregate; only the (value, count) pairs meet in the
    final map.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct(value, "n"))).alias("counts"))


def tokens_by_case(df: DataFrame, text: str, number: str) -> DataFrame:
    """Tokens of mixed rows: text values split on spaces into words, a number kept as one token.

    Rows are tagged structs (``text`` string, ``number`` int) with exactly one side set; a row
    with neither gives no token.
    """
    words = F.split(F.col(text), " ", -1)
    tokens = (
        F.when(F.col(text).isNotNull(), words)
        .when(F.col(number).isNotNull(), F.array(F.col(number).cast("string")))
        .otherwise(F.array().cast("array<string>"))
    )
    return df.select(F.explode(tokens).alias("token"))
