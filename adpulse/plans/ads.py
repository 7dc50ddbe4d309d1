"""Batch reports over the ad-click topic and the older space-separated ad log.

The topic carries a click-bot user with a large share of records, so joins on user id first
reduce each side to distinct keys (partial aggregation inside every task) whenever the result
allows it; where every click row must survive, adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.remark import remark_by_group
from adpulse.functions.timeutil import utc_date
from adpulse.operators.ingest import (
    VALID_ACTIONS_CTE,
    VALID_AD_LOG_CTE,
    VALID_CLICKS_CTE,
    parse_ad_clicks,
    parse_ad_log,
    valid_actions,
)
from adpulse.operators.ranking import rank_per_group, top_n_per_group
from adpulse.session import new_work_dir
from adpulse.sources import tables

LATENESS_MS = 10 * 60 * 1000


def ingest_ad_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the ad log in one pass into a table of valid rows and a quarantine of invalid
    lines with their reason; return the valid rows as written."""
    from adpulse.operators.ingest import AD_LOG_COLUMNS, parse_ad_log_lines
    from adpulse.sources.files import write_with_quarantine

    out_dir = out_dir or new_work_dir(spark, "ingest_ad_log")
    parsed = parse_ad_log_lines(tables.read_table(spark, tables_dir, tables.AGENT_LOG))
    return write_with_quarantine(parsed.labeled, out_dir).select(*AD_LOG_COLUMNS)


def top_ads_per_province(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per province of the ad log, the ``n`` ads with most clicks (ties by ad id)."""
    counts = parse_ad_log(spark, tables_dir).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    best = top_n_per_group(counts, ["province"], [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return best.select("province", "ad_id", "clicks", F.col("rn").cast("int"))


def area_ad_city_remark(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per area, the top ``n`` ads by clicks (rank, ties kept) with the top two cities' shares."""
    per_city = parse_ad_clicks(spark, tables_dir).groupBy("area", "ad_id", "city").agg(F.count(F.lit(1)).alias("n"))
    groups = remark_by_group(per_city, ["area", "ad_id"], "city").withColumnRenamed("total", "clicks")
    ranked = rank_per_group(groups, ["area"], [F.col("clicks").desc()], n)
    return ranked.select("area", "ad_id", "clicks", "city_remark", F.col("rk").cast("int"))


def late_ad_clicks(spark: SparkSession, tables_dir: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Clicks that reached the topic more than ``lateness_ms`` after they happened."""
    clicks = parse_ad_clicks(spark, tables_dir)
    delay = F.unix_millis("arrival") - F.unix_millis("event_time")
    return clicks.select("topic", "partition", "offset", "user_id", "ad_id", "event_time", "arrival", delay.alias("delay_ms")).where(
        F.col("delay_ms") > lateness_ms
    )


def duplicate_ad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values (any record, valid or not) delivered two or more times, with first arrival."""
    records = tables.read_table(spark, tables_dir, tables.AD_CLICK_MESSAGES)
    return (
        records.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival"))
        .where(F.col("copies") >= 2)
    )


def ad_daily_unique_users_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per (UTC day, ad): HyperLogLog++ estimate of distinct users, and exact click count.

    The sketch is a fixed-size aggregation buffer merged across tasks, so a hot ad never holds
    its user set in memory.
    """
    clicks = parse_ad_clicks(spark, tables_dir)
    return clicks.groupBy("dt", "ad_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"), F.count(F.lit(1)).alias("clicks")
    )


def _ids_as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("userid", F.col("user_id").cast("string")).withColumn("adid", F.col("ad_id").cast("string"))


def ad_counts_with_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New clicks per (day, user, ad) beside the stored count for that key (0 when none)."""
    counts = parse_ad_clicks(spark, tables_dir).groupBy("dt", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    stored = tables.read_table(spark, tables_dir, tables.USER_AD_COUNT).select("dt", "userid", "adid", F.col("count").alias("stored"))
    joined = _ids_as_text(counts).join(stored, ["dt", "userid", "adid"], "left")
    return joined.select("dt", "user_id", "ad_id", "clicks", F.coalesce("stored", F.lit(0)).alias("stored"))


def ad_clicks_excluding_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks per ad after removing every click of a blacklisted user.

    Clicks are first counted per (day, ad, user), so the anti-join sees each user once per
    day and ad instead of once per click.
    """
    per_user = parse_ad_clicks(spark, tables_dir).groupBy("dt", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    black = tables.read_table(spark, tables_dir, tables.BLACK_LIST).select("userid")
    kept = per_user.withColumn("userid", F.col("user_id").cast("string")).join(black, "userid", "left_anti")
    return kept.groupBy("dt", "ad_id").agg(F.sum("n").alias("clicks"))


def _click_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ad_clicks(spark, tables_dir).select("user_id").distinct()


def _visit_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_actions(spark, tables_dir).select("user_id").distinct()


def users_in_both_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users present both in the ad-click topic and in the action log."""
    return _click_users(spark, tables_dir).join(_visit_users(spark, tables_dir), "user_id", "left_semi")


def ad_users_not_in_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click (user_id, ad_id), repeats kept, whose user never appears in the action log."""
    clicks = parse_ad_clicks(spark, tables_dir).select("user_id", "ad_id")
    return clicks.join(_visit_users(spark, tables_dir), "user_id", "left_anti")


def daily_clicks_both_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click volume of the site log ('visit') and the ad topic ('ad'), in one union."""
    visits = (
        valid_actions(spark, tables_dir)
        .where(F.col("click_category_id").isNotNull())
        .select(utc_date(F.col("action_time")).alias("dt"), F.lit("visit").alias("source"))
    )
    ads = parse_ad_clicks(spark, tables_dir).select(F.col("dt").cast("date").alias("dt"), F.lit("ad").alias("source"))
    return visits.unionByName(ads).groupBy("dt", "source").agg(F.count(F.lit(1)).alias("clicks"))


def user_ads_and_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user of either source: distinct ads clicked and their record count, beside distinct
    click categories on the site and their line count (empty arrays and 0 for a missing side)."""
    # One aggregate per side: the distinct sets are merged partially inside every task (a set is
    # bounded by the ad or category catalog), and both sides come out partitioned by user, which
    # the full outer join reuses.
    ads = parse_ad_clicks(spark, tables_dir).groupBy("user_id").agg(
        F.array_sort(F.collect_set("ad_id")).alias("ad_ids"), F.count(F.lit(1)).alias("ad_clicks")
    )
    cats = (
        valid_actions(spark, tables_dir)
        .where(F.col("click_category_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("click_category_id")).alias("category_ids"), F.count(F.lit(1)).alias("category_clicks"))
    )
    empty = F.array().cast("array<bigint>")
    joined = ads.join(cats, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce("ad_ids", empty).alias("ad_ids"),
        F.coalesce("ad_clicks", F.lit(0)).cast("bigint").alias("ad_clicks"),
        F.coalesce("category_ids", empty).alias("category_ids"),
        F.coalesce("category_clicks", F.lit(0)).cast("bigint").alias("category_clicks"),
    )


ROUTES = (("North", 0), ("East", 1))
OTHER_ROUTE = 2


def route_of(area):
    """Route 0 for area exactly 'North', 1 for exactly 'East', 2 for every other area."""
    expr = F.when(area == ROUTES[0][0], F.lit(ROUTES[0][1]))
    for name, route in ROUTES[1:]:
        expr = expr.when(area == name, F.lit(route))
    return expr.otherwise(F.lit(OTHER_ROUTE))


def route_clicks_by_area_rule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clicks into one folder per route, then report each route's row count from the folders."""
    out_dir = out_dir or new_work_dir(spark, "route_clicks_by_area_rule")
    clicks = parse_ad_clicks(spark, tables_dir).withColumn("route", route_of(F.col("area")))
    # Each task writes its rows into the route folders; no shuffle by route, whose catch-all
    # route would otherwise land in a single task.
    clicks.write.mode("overwrite").partitionBy("route").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.groupBy(F.col("route").cast("int").alias("route")).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------------------------

TOP_ADS_PER_PROVINCE_SQL = f"""WITH {VALID_AD_LOG_CTE},
counts AS (SELECT province, ad_id, count(*) AS clicks FROM ad_log GROUP BY ALL)
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rn FROM counts
) WHERE rn <= 3"""

AREA_AD_CITY_REMARK_SQL = f"""WITH {VALID_CLICKS_CTE},
per_city AS (SELECT area, ad_id, city, count(*) AS n FROM clicks GROUP BY ALL),
ranked_city AS (
    SELECT *, row_number() OVER (PARTITION BY area, ad_id ORDER BY n DESC, city) AS crn,
           sum(n) OVER (PARTITION BY area, ad_id) AS total, count(*) OVER (PARTITION BY area, ad_id) AS members
    FROM per_city
),
groups AS (
    SELECT area, ad_id, CAST(max(total) AS BIGINT) AS clicks, max(members) AS members,
           max(CASE WHEN crn = 1 THEN city END) AS c1, max(CASE WHEN crn = 1 THEN n * 100 // total END) AS p1,
           max(CASE WHEN crn = 2 THEN city END) AS c2, max(CASE WHEN crn = 2 THEN n * 100 // total END) AS p2
    FROM ranked_city GROUP BY ALL
),
remarks AS (
    SELECT area, ad_id, clicks,
           c1 || ' ' || p1 || '%'
           || CASE WHEN members >= 2 THEN ',' || c2 || ' ' || p2 || '%' ELSE '' END
           || CASE WHEN members > 2 THEN ',其他 ' || (100 - p1 - p2) || '%' ELSE '' END AS city_remark
    FROM groups
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS INTEGER) AS rk FROM remarks
) WHERE rk <= 3"""

LATE_AD_CLICKS_SQL = f"""WITH {VALID_CLICKS_CTE}
SELECT topic, "partition", "offset", user_id, ad_id, event_time, arrival,
       epoch_ms(arrival) - epoch_ms(event_time) AS delay_ms
FROM clicks WHERE epoch_ms(arrival) - epoch_ms(event_time) > 600000"""

DUPLICATE_AD_MESSAGES_SQL = """
SELECT value, count(*) AS copies, timezone('UTC', min("timestamp")) AS first_arrival
FROM ad_click_messages GROUP BY value HAVING count(*) >= 2"""

AD_COUNTS_WITH_STORED_SQL = f"""WITH {VALID_CLICKS_CTE},
counts AS (SELECT dt, user_id, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT c.dt, c.user_id, c.ad_id, c.clicks, coalesce(s."count", 0) AS stored
FROM counts c LEFT JOIN user_ad_count s
  ON s.dt = c.dt AND s.userid = CAST(c.user_id AS VARCHAR) AND s.adid = CAST(c.ad_id AS VARCHAR)"""

AD_CLICKS_EXCLUDING_BLACKLIST_SQL = f"""WITH {VALID_CLICKS_CTE}
SELECT dt, ad_id, count(*) AS clicks FROM clicks
WHERE CAST(user_id AS VARCHAR) NOT IN (SELECT userid FROM black_list)
GROUP BY ALL"""

USERS_IN_BOTH_SOURCES_SQL = f"""WITH {VALID_ACTIONS_CTE},{VALID_CLICKS_CTE}
SELECT DISTINCT user_id FROM clicks WHERE user_id IN (SELECT user_id FROM actions)"""

AD_USERS_NOT_IN_VISITS_SQL = f"""WITH {VALID_ACTIONS_CTE},{VALID_CLICKS_CTE}
SELECT user_id, ad_id FROM clicks WHERE user_id NOT IN (SELECT user_id FROM actions)"""

DAILY_CLICKS_BOTH_SOURCES_SQL = f"""WITH {VALID_ACTIONS_CTE},{VALID_CLICKS_CTE},
both_sources AS (
    SELECT CAST(action_time AS DATE) AS dt, 'visit' AS source FROM actions WHERE click_category_id IS NOT NULL
    UNION ALL
    SELECT CAST(dt AS DATE), 'ad' FROM clicks
)
SELECT dt, source, count(*) AS clicks FROM both_sources GROUP BY ALL"""

USER_ADS_AND_CATEGORIES_SQL = f"""WITH {VALID_ACTIONS_CTE},{VALID_CLICKS_CTE},
ads AS (SELECT user_id, list_sort(list(DISTINCT ad_id)) AS ad_ids, count(*) AS ad_clicks FROM clicks GROUP BY 1),
cats AS (SELECT user_id, list_sort(list(DISTINCT click_category_id)) AS category_ids, count(*) AS category_clicks
         FROM actions WHERE click_category_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.user_id, c.user_id) AS user_id, coalesce(a.ad_ids, []) AS ad_ids, coalesce(a.ad_clicks, 0) AS ad_clicks,
       coalesce(c.category_ids, []) AS category_ids, coalesce(c.category_clicks, 0) AS category_clicks
FROM ads a FULL OUTER JOIN cats c ON a.user_id = c.user_id"""

ROUTE_CLICKS_BY_AREA_RULE_SQL = f"""WITH {VALID_CLICKS_CTE}
SELECT CAST(CASE WHEN area = 'North' THEN 0 WHEN area = 'East' THEN 1 ELSE 2 END AS INTEGER) AS route, count(*) AS n_rows
FROM clicks GROUP BY 1"""
