"""Search keyword reports. Keywords compare exactly: case, surrounding spaces and Unicode form
all distinguish them; nothing is trimmed or folded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.timeutil import utc_date
from adpulse.operators.ingest import VALID_ACTIONS_CTE, valid_actions
from adpulse.operators.ranking import top_n_per_group


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_actions(spark, tables_dir).where(F.col("search_keyword").isNotNull())


def keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per exact search keyword."""
    return _searches(spark, tables_dir).groupBy(F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("n"))


def keywords_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keywords grouped by their first code point, sorted by code point, with line counts."""
    searches = _searches(spark, tables_dir)
    return searches.groupBy(F.substring("search_keyword", 1, 1).alias("initial")).agg(
        F.array_sort(F.collect_set("search_keyword")).alias("keywords"), F.count(F.lit(1)).alias("n_lines")
    )


def top_keywords_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per UTC day of action time, the ``n`` most used keywords (ties by keyword)."""
    counts = _searches(spark, tables_dir).groupBy(
        utc_date(F.col("action_time")).alias("dt"), F.col("search_keyword").alias("keyword")
    ).agg(F.count(F.lit(1)).alias("n"))
    best = top_n_per_group(counts, ["dt"], [F.col("n").desc(), F.col("keyword").asc()], n)
    return best.select("dt", "keyword", "n", F.col("rn").cast("int"))


def search_keywords_with_prefix(spark: SparkSession, tables_dir: str, prefix: str = "H") -> DataFrame:
    """Keywords starting with ``prefix`` (case-sensitive, no trimming) and their line counts."""
    hits = _searches(spark, tables_dir).where(F.col("search_keyword").startswith(prefix))
    return hits.groupBy(F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("n"))


KEYWORD_FREQUENCY_SQL = f"""WITH {VALID_ACTIONS_CTE}
SELECT search_keyword AS keyword, count(*) AS n FROM actions WHERE search_keyword IS NOT NULL GROUP BY 1"""

KEYWORDS_BY_INITIAL_SQL = f"""WITH {VALID_ACTIONS_CTE},
per_keyword AS (SELECT search_keyword AS keyword, count(*) AS n FROM actions WHERE search_keyword IS NOT NULL GROUP BY 1)
SELECT substring(keyword, 1, 1) AS initial, list_sort(list(keyword)) AS keywords, CAST(sum(n) AS BIGINT) AS n_lines
FROM per_keyword GROUP BY 1"""

TOP_KEYWORDS_PER_DAY_SQL = f"""WITH {VALID_ACTIONS_CTE},
counts AS (SELECT CAST(action_time AS DATE) AS dt, search_keyword AS keyword, count(*) AS n
           FROM actions WHERE search_keyword IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY n DESC, keyword) AS INTEGER) AS rn FROM counts
) WHERE rn <= 10"""

SEARCH_KEYWORDS_WITH_PREFIX_SQL = f"""WITH {VALID_ACTIONS_CTE}
SELECT search_keyword AS keyword, count(*) AS n FROM actions WHERE starts_with(search_keyword, 'H') GROUP BY 1"""
