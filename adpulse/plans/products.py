"""Product reports: clicks joined to the product and city dimensions, per-product action
counts and the product listing in name order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.remark import remark_by_group
from adpulse.operators.ingest import VALID_ACTIONS_CTE, valid_actions
from adpulse.operators.ranking import rank_per_group
from adpulse.operators.setops import with_position, zip_by_position
from adpulse.plans.categories import tally
from adpulse.session import new_work_dir
from adpulse.sources import catalog, tables


def attach_dimensions(spark: SparkSession, tables_dir: str, database: str = "adpulse_dimensions") -> str:
    """Make product_info and city_info of a tables folder readable as tables of ``database``; returns its name."""
    catalog.ensure_database(spark, database, new_work_dir(spark, database))
    for name in (tables.PRODUCT_INFO, tables.CITY_INFO):
        catalog.attach_table(spark, tables.table_path(tables_dir, name), database, name)
    return database


def area_top_products_from(clicks: DataFrame, products: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Per area, the ``n`` top product names by clicks (rank, ties kept) with a city share remark.

    Clicks are inner-joined to both dimensions (unknown products and cities drop; an id listed
    twice doubles its clicks). Dimensions are small and fixed, so Catalyst broadcasts them when
    their size is under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    joined = (
        clicks.groupBy("click_product_id", "city_id").agg(F.count(F.lit(1)).alias("clicks"))
        .join(products.select(F.col("product_id").alias("click_product_id"), "product_name"), "click_product_id")
        .join(cities.select("city_id", "city_name", "area"), "city_id")
    )
    per_city = joined.groupBy("area", "product_name", "city_name").agg(F.sum("clicks").alias("n"))
    groups = remark_by_group(per_city, ["area", "product_name"], "city_name").withColumnRenamed("total", "click_count")
    ranked = rank_per_group(groups, ["area"], [F.col("click_count").desc()], n)
    return ranked.select("area", "product_name", "click_count", "city_remark", F.col("rk").cast("int"))


def area_top_products(spark: SparkSession, tables_dir: str, n: int = 3, database: str | None = None) -> DataFrame:
    """Per area, the three most clicked product names, with the top two cities' click shares.

    The dimensions are read as catalog tables ``product_info`` and ``city_info`` of ``database``. By
    default those of the tables folder are attached first.
    """
    database = database or attach_dimensions(spark, tables_dir)
    products, cities = (spark.table(f"`{database}`.`{name}`") for name in (tables.PRODUCT_INFO, tables.CITY_INFO))
    clicks = valid_actions(spark, tables_dir).where(F.col("click_product_id").isNotNull())
    return area_top_products_from(clicks, products, cities, n)


def product_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product id: clicks, ordered items and paid items; every field of a line counts."""

    def tagged(ids, kind):
        return F.transform(ids, lambda x: F.struct(x.alias("product_id"), F.lit(kind).alias("kind")))

    empty = F.array().cast("array<bigint>")
    every = F.concat(
        tagged(F.filter(F.array(F.col("click_product_id")), lambda x: x.isNotNull()), 0),
        tagged(F.coalesce(F.col("order_product_ids"), empty), 1),
        tagged(F.coalesce(F.col("pay_product_ids"), empty), 2),
    )
    rows = valid_actions(spark, tables_dir).select(F.explode(every).alias("_a")).select("_a.product_id", "_a.kind")
    return tally(rows, "product_id")


def product_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed product id with a listed name and its click lines (0 when never clicked).

    Clicks are aggregated per product before the join, so a hot product meets the dimension
    as a single row.
    """
    products = tables.read_table(spark, tables_dir, tables.PRODUCT_INFO).groupBy("product_id").agg(
        F.max("product_name").alias("product_name")
    )
    clicks = (
        valid_actions(spark, tables_dir)
        .where(F.col("click_product_id").isNotNull())
        .groupBy(F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    joined = products.join(clicks, "product_id", "left")
    return joined.select("product_id", "product_name", F.coalesce("clicks", F.lit(0)).alias("clicks"))


def products_sorted_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product rows by name (code point order, NULL names last), then id, with positions."""
    products = tables.read_table(spark, tables_dir, tables.PRODUCT_INFO).select("product_id", "product_name")
    placed = with_position(products, [F.col("product_name").asc_nulls_last(), F.col("product_id").asc()])
    return placed.select("position", "product_id", "product_name")


def zip_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product listing in id order zipped, row by row, with the same listing in name order."""
    products = tables.read_table(spark, tables_dir, tables.PRODUCT_INFO).select("product_id", "product_name")
    return zip_by_position(
        products,
        products,
        [F.col("product_id").asc(), F.col("product_name").asc_nulls_last()],
        [F.col("product_name").asc_nulls_last(), F.col("product_id").asc()],
        left_prefix="by_id_",
        right_prefix="by_name_",
    )


AREA_TOP_PRODUCTS_SQL = f"""WITH {VALID_ACTIONS_CTE},
joined AS (
    SELECT c.area, p.product_name, c.city_name
    FROM actions a JOIN product_info p ON p.product_id = a.click_product_id JOIN city_info c ON c.city_id = a.city_id
    WHERE a.click_product_id IS NOT NULL
),
per_city AS (SELECT area, product_name, city_name, count(*) AS n FROM joined GROUP BY ALL),
ranked_city AS (
    SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS crn,
           sum(n) OVER (PARTITION BY area, product_name) AS total,
           count(*) OVER (PARTITION BY area, product_name) AS members
    FROM per_city
),
groups AS (
    SELECT area, product_name, CAST(max(total) AS BIGINT) AS click_count, max(members) AS members,
           max(CASE WHEN crn = 1 THEN city_name END) AS c1, max(CASE WHEN crn = 1 THEN n * 100 // total END) AS p1,
           max(CASE WHEN crn = 2 THEN city_name END) AS c2, max(CASE WHEN crn = 2 THEN n * 100 // total END) AS p2
    FROM ranked_city GROUP BY ALL
),
remarks AS (
    SELECT area, product_name, click_count,
           c1 || ' ' || p1 || '%'
           || CASE WHEN members >= 2 THEN ',' || c2 || ' ' || p2 || '%' ELSE '' END
           || CASE WHEN members > 2 THEN ',其他 ' || (100 - p1 - p2) || '%' ELSE '' END AS city_remark
    FROM groups
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rk FROM remarks
) WHERE rk <= 3"""

PRODUCT_ACTION_COUNTS_SQL = f"""WITH {VALID_ACTIONS_CTE},
every_action AS (
    SELECT click_product_id AS product_id, 0 AS kind FROM actions WHERE click_product_id IS NOT NULL
    UNION ALL SELECT unnest(order_product_ids), 1 FROM actions WHERE order_product_ids IS NOT NULL
    UNION ALL SELECT unnest(pay_product_ids), 2 FROM actions WHERE pay_product_ids IS NOT NULL
)
SELECT product_id, count(*) FILTER (WHERE kind = 0) AS clicks, count(*) FILTER (WHERE kind = 1) AS orders,
       count(*) FILTER (WHERE kind = 2) AS pays
FROM every_action GROUP BY product_id"""

PRODUCT_CLICK_COUNTS_SQL = f"""WITH {VALID_ACTIONS_CTE},
products AS (SELECT product_id, max(product_name) AS product_name FROM product_info GROUP BY 1),
clicks AS (SELECT click_product_id AS product_id, count(*) AS clicks FROM actions WHERE click_product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.product_name, coalesce(c.clicks, 0) AS clicks
FROM products p LEFT JOIN clicks c ON c.product_id = p.product_id"""

PRODUCTS_SORTED_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY product_name ASC NULLS LAST, product_id) AS position, product_id, product_name
FROM product_info"""

ZIP_PRODUCT_ORDERS_SQL = """WITH by_id AS (
    SELECT row_number() OVER (ORDER BY product_id, product_name NULLS LAST) AS position, product_id, product_name
    FROM product_info
), by_name AS (
    SELECT row_number() OVER (ORDER BY product_name NULLS LAST, product_id) AS position, product_id, product_name
    FROM product_info
)
SELECT i.position, i.product_id AS by_id_product_id, i.product_name AS by_id_product_name,
       n.product_id AS by_name_product_id, n.product_name AS by_name_product_name
FROM by_id i JOIN by_name n ON n.position = i.position"""
