"""Profiles of the categories each user clicks, kept up to date one day's log at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.ingest import VALID_ACTIONS_CTE, parse_user_actions
from adpulse.session import new_work_dir
from adpulse.sources import files
from adpulse.streaming.state import VersionedTable


def profile_table(path: str) -> VersionedTable:
    """Stored profiles: clicks by category, the latest day with a click, and the day added last."""
    schema = "user_id bigint, clicks map<bigint, bigint>, last_date date, added date"
    return VersionedTable(path, ["user_id"], ["clicks", "last_date", "added"], schema)


def add_day(spark: SparkSession, profiles: VersionedTable, actions: DataFrame, day) -> bool:
    """Add one day's actions to the stored profiles; False if that day is there already.

    Only users with a click on that day are written. A day whose write broke off is not there yet,
    and adding it again replaces what was left of it. Days may come in any order, one at a time.
    """
    if not profiles.is_initialized(spark):
        profiles.initialize(spark.createDataFrame([], profiles.schema))
    step = profiles.batches(spark, profiles.delta_path)[-1] + 1
    if not profiles.changes(spark).where(F.col("added") == F.lit(day)).isEmpty():
        return False
    clicks = actions.where("click_category_id is not null").groupBy("user_id", "click_category_id").agg(F.count(F.lit(1)).alias("n"))
    fresh = clicks.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("click_category_id", "n"))).alias("fresh"))
    stored = profiles.read(spark, before=step).select("user_id", "clicks", "last_date")
    none = F.create_map().cast("map<bigint, bigint>")

    def add(category, a, b):
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    merged = fresh.join(stored, "user_id", "left").select(
        "user_id",
        F.map_zip_with(F.coalesce("clicks", none), "fresh", add).alias("clicks"),
        F.greatest("last_date", F.lit(day)).alias("last_date"),
        F.lit(day).alias("added"),
    )
    profiles.write_batch(merged, step)
    profiles.maybe_snapshot(spark, step)
    return True


def current_profiles(spark: SparkSession, profiles: VersionedTable) -> DataFrame:
    """One row per user: categories, ascending, with the clicks of each, and the latest day with a click."""
    categories = F.array_sort(F.map_keys("clicks"))
    counts = F.transform(categories, lambda c: F.element_at("clicks", c))
    return profiles.read(spark).select("user_id", categories.alias("category_ids"), counts.alias("clicks"), "last_date")


def user_category_profile(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Profiles after adding the log day by day: user_id, category_ids, clicks, last_date.

    The log is first stored by date, so that each day reads its own part only. In a ``work_dir``
    used before, days that are there already are left out.
    """
    work_dir = work_dir or new_work_dir(spark, "user_category_profile")
    log = f"{work_dir}/actions"
    files.write_partitioned(parse_user_actions(spark, tables_dir).select("date", "user_id", "click_category_id"), log, "date")
    actions = spark.read.schema("user_id bigint, click_category_id bigint, date date").parquet(log)
    profiles = profile_table(f"{work_dir}/profiles")
    for row in actions.select("date").distinct().orderBy("date").collect():
        add_day(spark, profiles, actions.where(F.col("date") == F.lit(row.date)), row.date)
    return current_profiles(spark, profiles)


USER_CATEGORY_PROFILE_SQL = f"""WITH {VALID_ACTIONS_CTE},
counts AS (
    SELECT user_id, click_category_id AS c, count(*) AS n, max(date) AS last_date
    FROM actions WHERE click_category_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, list(c ORDER BY c) AS category_ids, list(n ORDER BY c) AS clicks, max(last_date) AS last_date
FROM counts GROUP BY user_id"""
