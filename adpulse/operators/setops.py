"""Positional and set operators: global positions, zipping by position, and bag subtraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import ensure_rdd_checkpoint_dir

_IDX_BITS = 33


def with_position(df: DataFrame, order_cols: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number rows 1..N under ``order_cols`` without moving all rows into one task.

    ``orderBy`` range-partitions and sorts; ``monotonically_increasing_id`` then encodes
    (partition, index within partition). Partition sizes - one row per partition - give each
    partition's starting offset, which is broadcast back (its size is bounded by the partition
    count, not by the data). Rows tied under ``order_cols`` get adjacent positions.
    """
    # Range bounds are sampled, so sorting twice may cut partitions differently: sizes and
    # positions have to come from one sorted copy.
    ensure_rdd_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _IDX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND((1 << _IDX_BITS) - 1)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.select(*df.columns, (F.col("_offset") + F.col("_idx") + 1).alias(position_col))


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column],
    right_order: Sequence[Column],
    left_prefix: str = "left_",
    right_prefix: str = "right_",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` under the given orders.

    Both sides must have the same number of rows; a row without a partner fails the job.
    """
    lp = with_position(left, left_order, "position").select(
        "position", F.lit(True).alias("_lhit"), *[F.col(c).alias(left_prefix + c) for c in left.columns]
    )
    rp = with_position(right, right_order, "position").select(
        "position", F.lit(True).alias("_rhit"), *[F.col(c).alias(right_prefix + c) for c in right.columns]
    )
    unmatched = F.col("_lhit").isNull() | F.col("_rhit").isNull()
    checked = lp.join(rp, "position", "full_outer").where(
        F.when(unmatched, F.raise_error(F.lit("zip_by_position: datasets differ in length"))).otherwise(F.lit(True))
    )
    return checked.drop("_lhit", "_rhit")


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` that never occur in ``right``, keeping duplicates of the rest.

    ``[1, 1, 2, 2] - [2]`` is ``[1, 1]``: neither SQL ``EXCEPT`` (which de-duplicates) nor
    ``EXCEPT ALL`` (which removes one copy per match). Columns compare null-safely.
    """
    cond = None
    right_d = right.distinct()
    for c in left.columns:
        term = left[c].eqNullSafe(right_d[c])
        cond = term if cond is None else cond & term
    return left.join(right_d, cond, "left_anti")
