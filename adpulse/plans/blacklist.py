"""The click blacklist and its stored counts for a known division of the stream into micro-batches.

The streaming job decides batch by batch, and a ban stops later additions, so its stored counts
depend on where batches begin and end. Here the same state comes from set operations over all
batches at once: to audit the stored tables, or to rebuild them after a fault.

Until a user is banned, each batch adds its counts below the threshold to the stored ones. So the
running sum over batches tells in which batch a key reaches the threshold, and the earliest such
batch of any key is the user's ban: what later batches hold counts for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.ingest import VALID_CLICKS_CTE, parse_ad_clicks, parse_click_records
from adpulse.sources import tables

BAN_THRESHOLD = 30
KEYS = ["dt", "userid", "adid"]
RECORD = ["topic", "partition", "offset"]


def _counted(clicks: DataFrame, black_list: DataFrame, stored: DataFrame, threshold: int) -> DataFrame:
    """Clicks per batch and key of users not listed at first, the stored count after that batch, and the user's ban."""
    counted = clicks.groupBy("batch_id", *KEYS).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.join(black_list.select("userid").distinct(), "userid", "left_anti")
    counted = counted.join(stored.select(*KEYS, F.col("count").alias("prior")), KEYS, "left")
    added = F.sum(F.when(F.col("n") < threshold, F.col("n")).otherwise(0)).over(Window.partitionBy(*KEYS).orderBy("batch_id"))
    counted = counted.withColumn("total", F.coalesce("prior", F.lit(0)) + added)
    full = (F.col("n") >= threshold) | (F.col("total") >= threshold)
    bans = counted.where(full).groupBy("userid").agg(F.min("batch_id").alias("banned_in"))
    return counted.join(bans, "userid", "left")


def stored_counts(clicks: DataFrame, black_list: DataFrame, stored: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """The stored clicks per day, user and ad after the last batch: (dt, userid, adid, count).

    ``clicks`` has one row per click: batch_id and the three keys. ``stored`` holds the counts
    before the first batch; those that no batch changes are returned as they are.
    """
    counted = _counted(clicks, black_list, stored, threshold)
    counts_for = (F.col("n") < threshold) & (F.col("banned_in").isNull() | (F.col("batch_id") <= F.col("banned_in")))
    last = counted.where(counts_for).groupBy(*KEYS).agg(F.max("total").alias("total"))
    return stored.select(*KEYS, "count").join(last, KEYS, "full").select(*KEYS, F.coalesce("total", "count").alias("count"))


def listed_users(clicks: DataFrame, black_list: DataFrame, stored: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """All users listed after the last batch, each once: (userid, banned_in), null for those listed before."""
    bans = _counted(clicks, black_list, stored, threshold).where("banned_in is not null").select("userid", "banned_in").distinct()
    return black_list.select("userid", F.lit(None).cast("long").alias("banned_in")).distinct().union(bans)


def batched_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks with the micro-batch that took them in; a record without a batch takes no part."""
    clicks = parse_ad_clicks(spark, tables_dir)
    batches = tables.read_table(spark, tables_dir, "ad_click_batches").select("batch_id", *RECORD)
    user, ad = F.col("user_id").cast("string").alias("userid"), F.col("ad_id").cast("string").alias("adid")
    return clicks.join(batches, RECORD).select("batch_id", "dt", user, ad)


def ad_blacklist_stored_counts_by_batch(spark: SparkSession, tables_dir: str, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Stored clicks per day, user and ad after the batches that ``ad_click_batches`` names."""
    black_list, stored = (tables.read_table(spark, tables_dir, t) for t in (tables.BLACK_LIST, tables.USER_AD_COUNT))
    return stored_counts(batched_clicks(spark, tables_dir), black_list, stored, threshold)


def ad_billable_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and ad, records received, repeats, clicks of banned users, and clicks that can be billed.

    Records with the same bytes are one click, and each further one is a repeat. Clicks of a user who
    ends up on the blacklist are banned, also those before the ban.
    """
    records = tables.read_table(spark, tables_dir, tables.AD_CLICK_MESSAGES)
    # Equal values are decoded once, as the first record that holds them.
    first = F.min(F.struct(*RECORD, "timestamp")).alias("first")
    copies = records.groupBy("value").agg(first, F.count(F.lit(1)).alias("received")).select("first.*", "value", "received")
    user = F.col("user_id").cast("string").alias("userid")
    clicks = parse_click_records(copies).valid.join(copies.select(*RECORD, "received"), RECORD).select("dt", "ad_id", user, "received")
    # One row per user, day and ad reaches the join, however often a bot clicks.
    clicks = clicks.groupBy("dt", "ad_id", "userid").agg(F.sum("received").alias("received"), F.count(F.lit(1)).alias("clicks"))
    counted = parse_ad_clicks(spark, tables_dir).select(F.lit(0).alias("batch_id"), "dt", user, F.col("ad_id").cast("string").alias("adid"))
    black_list, stored = (tables.read_table(spark, tables_dir, t) for t in (tables.BLACK_LIST, tables.USER_AD_COUNT))
    listed = listed_users(counted, black_list, stored).select("userid", F.lit(True).alias("listed"))
    banned = F.when(F.col("listed"), F.col("clicks")).otherwise(0)
    return clicks.join(listed, "userid", "left").groupBy("dt", "ad_id").agg(
        F.sum("received").alias("received"),
        F.sum(F.col("received") - F.col("clicks")).alias("repeats"),
        F.sum(banned).alias("banned"),
        F.sum(F.col("clicks") - banned).alias("billable"),
    )


AD_BILLABLE_CLICKS_SQL = f"""WITH {VALID_CLICKS_CTE},
counts AS (
    SELECT dt, CAST(user_id AS VARCHAR) AS userid, ad_id, count(*) AS received, count(DISTINCT value) AS n
    FROM clicks JOIN ad_click_messages USING (topic, "partition", "offset") GROUP BY ALL
),
banned AS (
    SELECT userid FROM black_list
    UNION SELECT c.userid FROM counts c LEFT JOIN user_ad_count s
        ON s.dt = c.dt AND s.userid = c.userid AND s.adid = CAST(c.ad_id AS VARCHAR)
    WHERE received + coalesce(s."count", 0) >= 30
)
SELECT dt, ad_id, CAST(sum(received) AS BIGINT) AS received, CAST(sum(received - n) AS BIGINT) AS repeats,
       CAST(sum(CASE WHEN userid IN (SELECT userid FROM banned) THEN n ELSE 0 END) AS BIGINT) AS banned,
       CAST(sum(CASE WHEN userid IN (SELECT userid FROM banned) THEN 0 ELSE n END) AS BIGINT) AS billable
FROM counts GROUP BY dt, ad_id"""

#: Each batch's counts, running sums and bans, in the same closed form.
STORED_COUNTS_BY_BATCH_SQL = f"""WITH {VALID_CLICKS_CTE},
counted AS (
    SELECT batch_id, dt, CAST(user_id AS VARCHAR) AS userid, CAST(ad_id AS VARCHAR) AS adid, count(*) AS n
    FROM clicks JOIN ad_click_batches USING (topic, "partition", "offset")
    WHERE CAST(user_id AS VARCHAR) NOT IN (SELECT userid FROM black_list) GROUP BY ALL
),
summed AS (
    SELECT c.*, coalesce(s."count", 0) + sum(CASE WHEN n < 30 THEN n ELSE 0 END)
        OVER (PARTITION BY c.dt, c.userid, c.adid ORDER BY batch_id) AS total
    FROM counted c LEFT JOIN user_ad_count s USING (dt, userid, adid)
),
bans AS (SELECT userid, min(batch_id) AS banned_in FROM summed WHERE n >= 30 OR total >= 30 GROUP BY userid),
changed AS (
    SELECT dt, userid, adid, max(total) AS total FROM summed LEFT JOIN bans USING (userid)
    WHERE n < 30 AND (banned_in IS NULL OR batch_id <= banned_in) GROUP BY ALL
)
SELECT dt, userid, adid, CAST(coalesce(total, "count") AS BIGINT) AS "count"
FROM user_ad_count FULL JOIN changed USING (dt, userid, adid)"""
