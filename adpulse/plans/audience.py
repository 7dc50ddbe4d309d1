"""Who the users are: their visits across site and ads, segments of like interests, and products
to recommend to them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.ingest import VALID_ACTIONS_CTE, VALID_CLICKS_CTE, parse_ad_clicks, valid_actions
from adpulse.operators.ranking import top_n_per_group
from adpulse.session import ensure_rdd_checkpoint_dir

PAUSE_MINUTES = 30
SEGMENTS = 8
RECOMMENDATIONS = 10


def user_visits(spark: SparkSession, tables_dir: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Each user's activity on the site and on ads, cut wherever they pause for longer than ``pause_minutes``.

    Events of a user that fall into one slot of that length always belong to one visit. So they
    are added up by slot inside the tasks that read them, and only slots are put in order: of even
    the busiest user, a day has no more than 48 by default.
    """
    pause = pause_minutes * 60_000_000
    none = F.lit(None).cast("timestamp")
    lines = valid_actions(spark, tables_dir).select(
        "user_id", F.col("action_time").alias("at"), none.alias("ad_at"), F.col("pay_category_ids").isNotNull().alias("paid")
    )
    clicks = parse_ad_clicks(spark, tables_dir)
    clicks = clicks.select("user_id", F.col("event_time").alias("at"), F.col("event_time").alias("ad_at"), F.lit(False).alias("paid"))
    slot = (F.unix_micros("at") - F.pmod(F.unix_micros("at"), F.lit(pause))).alias("slot")
    slots = lines.union(clicks).groupBy("user_id", slot).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.count_if(F.col("ad_at").isNull()).alias("actions"),
        F.count("ad_at").alias("ad_clicks"),
        F.min("ad_at").alias("ad_at"),
        F.max("paid").alias("paid"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    paused = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > pause
    visits = slots.withColumn("paused", F.coalesce(paused, F.lit(False)).cast("int")).withColumn("visit", F.sum("paused").over(in_order))
    start = F.min("first")
    return visits.groupBy("user_id", "visit").agg(
        start.alias("visit_start"),
        F.max("last").alias("visit_end"),
        F.sum("actions").alias("actions"),
        F.sum("ad_clicks").alias("ad_clicks"),
        F.coalesce(F.min("ad_at") == start, F.lit(False)).alias("from_ad"),
        F.max("paid").alias("paid"),
    ).drop("visit")


def product_recommendations(spark: SparkSession, tables_dir: str, n: int = RECOMMENDATIONS) -> DataFrame:
    """Per user, the ``n`` products that shoppers order most often with those of the user's latest order.

    Equal orders are paired up once, and candidates are ranked once for all users whose latest
    orders hold the same products. Popular products are ordered with nearly all others, so only
    products that can be among the best are scored. The partial scores from each product's
    most frequent partners give a score that the ``n`` best reach at least. A product that reaches
    it shares, with one of an order's m products, at least an m-th of that many orders.
    """
    ensure_rdd_checkpoint_dir(spark)
    ordered = valid_actions(spark, tables_dir).where("order_product_ids is not null")
    ordered = ordered.select("user_id", "action_time", "line", F.array_sort(F.array_distinct("order_product_ids")).alias("ids"))
    orders = ordered.groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    pairs = orders.select(F.explode("ids").alias("has"), "ids", "n").select("has", F.explode("ids").alias("product_id"), "n")
    pairs = pairs.where("has != product_id").groupBy("has", "product_id").agg(F.sum("n").alias("orders")).checkpoint()

    latest = ordered.groupBy("user_id").agg(F.max(F.struct("action_time", "line", "ids"))["ids"].alias("ids")).checkpoint()
    wanted = latest.select("ids").distinct().select("ids", F.explode("ids").alias("has"))
    scored = _scores(pairs, _candidates(wanted, pairs, n))
    best = top_n_per_group(scored, ["ids"], [F.desc("score"), F.asc("product_id")], n, "rn")
    return latest.join(best, "ids").select("user_id", "product_id", "score", "rn")


def _candidates(wanted: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """(ids, product_id) for all products that can be among the ``n`` best of an order, and few others."""
    outside = ~F.array_contains("ids", F.col("product_id"))
    frequent = top_n_per_group(pairs, ["has"], [F.desc("orders"), F.asc("product_id")], 2 * n, "place").drop("place")
    known = wanted.join(frequent, "has").where(outside).groupBy("ids", "product_id").agg(F.sum("orders").alias("score"))
    known = top_n_per_group(known, ["ids"], [F.desc("score"), F.asc("product_id")], n, "place")
    reached = known.where(F.col("place") == n).select("ids", F.col("score").alias("reached"))

    # Numbers of orders fall into classes, so that a join meets only pairs that are frequent enough.
    level = lambda orders: F.floor(4 * F.log2(orders)).cast("int")
    most = pairs.groupBy("has").agg(level(F.max("orders")).alias("most"))
    least = level(F.greatest(F.lit(1), F.ceil(F.coalesce("reached", F.lit(1)) / F.size("ids"))))
    sought = wanted.join(reached, "ids", "left").join(most, "has").withColumn("least", least).where("least <= most")
    sought = sought.select("ids", "has", F.explode(F.sequence("least", "most")).alias("level"))
    return sought.join(pairs.withColumn("level", level(F.col("orders"))), ["has", "level"]).where(outside).select("ids", "product_id").distinct()


def _scores(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ids, product_id, score): the orders that hold a candidate and a product of ``ids``, added up over these."""
    asked = candidates.select("ids", "product_id", F.explode("ids").alias("has"))
    return asked.join(pairs, ["has", "product_id"]).groupBy("ids", "product_id").agg(F.sum("orders").alias("score"))


def interests(actions: DataFrame) -> DataFrame:
    """(user_id, shares): the share of each user's category clicks in every category, by ascending id.

    The list of categories, which grows with the shop and not with its log, becomes part of the plan.
    """
    clicks = actions.where("click_category_id is not null").groupBy("user_id", "click_category_id").agg(F.count(F.lit(1)).alias("n"))
    categories = sorted(row[0] for row in clicks.select("click_category_id").distinct().collect())
    counts = clicks.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("click_category_id", "n"))).alias("counts"), F.sum("n").alias("total")
    )
    ids = F.array(*[F.lit(c) for c in categories]).cast("array<bigint>")
    return counts.select("user_id", F.transform(ids, lambda c: F.coalesce(F.col("counts")[c], F.lit(0)) / F.col("total")).alias("shares"))


def segmented(interests: DataFrame, k: int = SEGMENTS, seed: int = 1, attempts: int = 10) -> DataFrame:
    """(user_id, segment) by k-means over (user_id, shares).

    Users with equal interests are one point with their number as its weight. With no more than
    ``k`` points, each is a segment. Where a start leaves a segment without users, another one is
    tried, ``attempts`` in all.
    """
    ensure_rdd_checkpoint_dir(interests.sparkSession)
    users = interests.checkpoint()
    points = users.groupBy("shares").agg(F.count(F.lit(1)).cast("double").alias("users")).checkpoint()
    if len(points.head(k + 1)) <= k:
        placed = points.select("shares", (F.row_number().over(Window.orderBy("shares")) - 1).alias("segment"))
    else:
        vectors = points.withColumn("features", array_to_vector("shares"))
        for attempt in range(attempts):
            means = KMeans(k=k, seed=seed + attempt, maxIter=100, tol=1e-4, weightCol="users", predictionCol="segment")
            model = means.fit(vectors)
            if len(model.summary.clusterSizes) == k and min(model.summary.clusterSizes) > 0:
                break
        placed = model.transform(vectors).select("shares", "segment")
    return users.join(placed, "shares").select("user_id", "segment")


def user_segments(spark: SparkSession, tables_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Users in ``k`` segments of like interests, judged by the categories that they click."""
    return segmented(interests(valid_actions(spark, tables_dir)), k)


USER_VISITS_SQL = f"""WITH {VALID_ACTIONS_CTE}, {VALID_CLICKS_CTE},
events AS (
    SELECT user_id, action_time AS t, FALSE AS ad, pay_category_ids IS NOT NULL AS paid FROM actions
    UNION ALL SELECT user_id, event_time, TRUE, FALSE FROM clicks
),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE AS paused FROM events),
numbered AS (SELECT *, count(*) FILTER (WHERE paused) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM gaps),
started AS (SELECT *, min(t) OVER (PARTITION BY user_id, visit) AS visit_start FROM numbered)
SELECT user_id, visit_start, max(t) AS visit_end, count(*) FILTER (WHERE NOT ad) AS actions, count(*) FILTER (WHERE ad) AS ad_clicks,
       bool_or(ad AND t = visit_start) AS from_ad, bool_or(paid) AS paid
FROM started GROUP BY user_id, visit, visit_start"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {VALID_ACTIONS_CTE},
orders AS MATERIALIZED (
    SELECT row_number() OVER () AS o, user_id, action_time, line, list_distinct(order_product_ids) AS ids
    FROM actions WHERE order_product_ids IS NOT NULL
),
items AS MATERIALIZED (SELECT o, unnest(ids) AS id FROM orders),
pairs AS (SELECT a.id AS has, b.id AS product_id, count(*) AS n FROM items a JOIN items b ON a.o = b.o AND a.id <> b.id GROUP BY ALL),
latest AS (SELECT user_id, ids FROM orders QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY action_time DESC, line DESC) = 1),
scored AS (
    SELECT user_id, product_id, CAST(sum(n) AS BIGINT) AS score
    FROM (SELECT user_id, ids, unnest(ids) AS has FROM latest) JOIN pairs USING (has)
    WHERE NOT list_contains(ids, product_id) GROUP BY ALL
)
SELECT user_id, product_id, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rn
FROM scored QUALIFY rn <= 10"""
