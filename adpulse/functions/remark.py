"""The share remark of the top-N reports: '<member> <p>%' for the two biggest members of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Label of the remainder share in the remark ("other").
OTHER_LABEL = "其他"


def remark_by_group(counts: DataFrame, group_cols: list[str], member_col: str, n_col: str = "n") -> DataFrame:
    """One row per group with ``total`` and the share remark ``city_remark``.

    ``counts`` holds one row per (group, member) with its count. The two largest members (ties by
    member ascending) are written as ``'<member> <p>%'`` with ``p = n * 100 div total``, truncated.
    Only with more than two members is ``'其他 <r>%'`` appended, ``r = 100 - p1 - p2``. Parts are
    joined with ',' and no space.

    The input is already aggregated to (group, member), so each window partition holds one
    group's members only; the two leaders are kept and folded into a single row.
    """
    by_group = Window.partitionBy(*group_cols)
    ordered = by_group.orderBy(F.col(n_col).desc(), F.col(member_col).asc())
    ranked = (
        counts.withColumn("_rn", F.row_number().over(ordered))
        .withColumn("_total", F.sum(n_col).over(by_group))
        .withColumn("_members", F.count(F.lit(1)).over(by_group))
        .where(F.col("_rn") <= 2)
        .withColumn("_p", F.expr(f"(`{n_col}` * 100) div _total"))
    )
    folded = ranked.groupBy(*group_cols).agg(
        F.first("_total").alias("total"),
        F.first("_members").alias("_members"),
        F.sort_array(F.collect_list(F.struct("_rn", F.col(member_col).alias("_name"), "_p"))).alias("_top"),
    )
    shares = F.transform(F.col("_top"), lambda m: F.concat(m["_name"], F.lit(" "), m["_p"].cast("string"), F.lit("%")))
    rest = F.lit(100) - F.aggregate(F.col("_top"), F.lit(0).cast("long"), lambda acc, m: acc + m["_p"])
    other = F.concat(F.lit(OTHER_LABEL + " "), rest.cast("string"), F.lit("%"))
    remark = F.array_join(
        F.when(F.col("_members") > 2, F.concat(shares, F.array(other))).otherwise(shares), ","
    )
    return folded.select(*group_cols, "total", remark.alias("city_remark"))
