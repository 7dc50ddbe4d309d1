"""Health and volume reports over the raw action log: ingestion metrics, daily activity, key
skew, exact duplicates and random samples."""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.timeutil import utc_date
from adpulse.operators.ingest import ACTION_COLUMNS, VALID_ACTIONS_CTE, parse_action_lines, user_actions, valid_actions
from adpulse.operators.ranking import top_k
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.files import read_status, write_by_status

METRIC_COLUMNS = [
    "lines",
    "valid_lines",
    "rejected_lines",
    "click_lines",
    "order_lines",
    "pay_lines",
    "search_lines",
    "other_lines",
]


def action_kind():
    """The kind of a valid line, by the first that applies: click, order, pay, search, other."""
    return (
        F.when(F.col("click_category_id").isNotNull(), F.lit("click"))
        .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
        .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
        .when(F.col("search_keyword").isNotNull(), F.lit("search"))
        .otherwise(F.lit("other"))
    )


@dataclass(frozen=True)
class IngestResult:
    actions_path: str
    quarantine_path: str
    metrics: dict


def ingest_user_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> IngestResult:
    """Parse the raw action log once and write valid rows and rejected lines as two tables.

    Both tables come out of one scan: rows are written to one folder partitioned by ``status``
    (``valid`` / ``rejected``), which gives ``<out>/status=valid`` (the actions table) and
    ``<out>/status=rejected`` (the quarantine, with the reason). The line counts are gathered
    by an :class:`Observation` on the same pass, so reporting costs no extra job.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest_user_actions")
    raw = tables.read_table(spark, tables_dir, tables.USER_VISIT_ACTION)
    rows = parse_action_lines(raw).labeled
    obs = Observation("action_log_metrics")
    valid = F.col("status") == "valid"
    kind = action_kind()
    observed = rows.observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        *[F.count_if(valid & (kind == k)).alias(f"{k}_lines") for k in ("click", "order", "pay", "search", "other")],
    )
    write_by_status(observed, out_dir)
    return IngestResult(f"{out_dir}/status=valid", f"{out_dir}/status=rejected", obs.get)


def action_log_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines read, valid, rejected, and valid lines by kind, counted during ingestion."""
    result = ingest_user_actions(spark, tables_dir)
    schema = ", ".join(f"{c} bigint" for c in METRIC_COLUMNS)
    return spark.createDataFrame([tuple(int(result.metrics[c]) for c in METRIC_COLUMNS)], schema)


def parse_user_actions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion job and return the actions table it wrote."""
    result = ingest_user_actions(spark, tables_dir)
    labeled = user_actions(spark, tables_dir).labeled
    return read_status(labeled, posixpath.dirname(result.actions_path), "valid").select(*ACTION_COLUMNS)


def daily_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of action time: lines, distinct users and sessions, and lines of each kind."""
    a = valid_actions(spark, tables_dir).withColumn("kind", action_kind())
    return a.groupBy(utc_date(F.col("action_time")).alias("dt")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("click", "order", "pay", "search")],
    )


def action_skew_by_user(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` users with most valid lines, with their share of all valid lines.

    The total is a scalar subquery over the per-user counts, so the per-user rows never meet in
    one task and the subquery reuses the same shuffle instead of parsing the log again.
    """
    per_user = valid_actions(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = per_user.select(F.sum("n_rows")).scalar()
    ranked = top_k(per_user, [F.col("n_rows").desc(), F.col("user_id").asc()], n)
    return ranked.select("user_id", "n_rows", (F.col("n_rows") / total).alias("share"), F.col("rn").cast("int"))


def dedupe_action_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw log with exact repeated lines removed, and return what was written.

    Lines compare exactly as text (a trailing carriage return matters; empty lines count).
    ``distinct`` de-duplicates inside every task before the shuffle, so a line repeated
    millions of times sends one copy per task.
    """
    out_dir = out_dir or new_work_dir(spark, "dedupe_action_lines")
    raw = tables.read_table(spark, tables_dir, tables.USER_VISIT_ACTION)
    raw.select("value").distinct().write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts occurring at least twice in the raw log, with their number of copies."""
    raw = tables.read_table(spark, tables_dir, tables.USER_VISIT_ACTION)
    return raw.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def _draws(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """Raw lines with a number in [0, 1) that depends on the seed, the file and the row only."""
    raw = tables.read_table(spark, tables_dir, tables.USER_VISIT_ACTION)
    code = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return raw.select("value", (F.shiftrightunsigned(code, 11) * F.lit(2.0**-53)).alias("draw"))


def sample_action_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Each raw line kept independently with probability ``fraction`` (Bernoulli sample).

    The same seed keeps the same lines, however the files are split into tasks.
    """
    return _draws(spark, tables_dir, seed).where(F.col("draw") < fraction).select("value")


def resample_action_lines(spark: SparkSession, tables_dir: str, fraction: float = 2.0, seed: int = 42) -> DataFrame:
    """Each raw line repeated a Poisson(``fraction``) number of times (sampling with replacement).

    The same seed gives the same lines, however the files are split into tasks.
    """
    below, term, total, k = [], math.exp(-fraction), 0.0, 0
    while total < 1 - 2.0**-52 and k < 20 + 10 * fraction:
        total += term
        below.append(total)
        k += 1
        term *= fraction / k
    # The draw passes one bound of the distribution function for each copy.
    copies = F.size(F.filter(F.array(*map(F.lit, below)), lambda bound: F.col("draw") >= bound))
    return _draws(spark, tables_dir, seed).select("value", F.explode(F.array_repeat(F.lit(1), copies))).select("value")


_KIND_SQL = """CASE WHEN click_category_id IS NOT NULL THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'pay' WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'other' END"""

ACTION_LOG_METRICS_SQL = f"""WITH {VALID_ACTIONS_CTE},
kinds AS (SELECT {_KIND_SQL} AS kind FROM actions)
SELECT (SELECT count(*) FROM user_visit_action) AS lines,
       (SELECT count(*) FROM actions) AS valid_lines,
       (SELECT count(*) FROM user_visit_action) - (SELECT count(*) FROM actions) AS rejected_lines,
       count(*) FILTER (WHERE kind = 'click') AS click_lines,
       count(*) FILTER (WHERE kind = 'order') AS order_lines,
       count(*) FILTER (WHERE kind = 'pay') AS pay_lines,
       count(*) FILTER (WHERE kind = 'search') AS search_lines,
       count(*) FILTER (WHERE kind = 'other') AS other_lines
FROM kinds"""

PARSE_USER_ACTIONS_SQL = f"""WITH {VALID_ACTIONS_CTE}
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM actions"""

DAILY_ACTIVITY_REPORT_SQL = f"""WITH {VALID_ACTIONS_CTE},
kinds AS (SELECT *, {_KIND_SQL} AS kind FROM actions)
SELECT CAST(action_time AS DATE) AS dt, count(*) AS lines, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE kind = 'click') AS click_lines, count(*) FILTER (WHERE kind = 'order') AS order_lines,
       count(*) FILTER (WHERE kind = 'pay') AS pay_lines, count(*) FILTER (WHERE kind = 'search') AS search_lines
FROM kinds GROUP BY 1"""

ACTION_SKEW_BY_USER_SQL = f"""WITH {VALID_ACTIONS_CTE},
per_user AS (SELECT user_id, count(*) AS n_rows FROM actions GROUP BY 1)
SELECT user_id, n_rows, n_rows::DOUBLE / (SELECT count(*) FROM actions) AS share, rn FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY n_rows DESC, user_id) AS INTEGER) AS rn FROM per_user
) WHERE rn <= 20"""

DEDUPE_ACTION_LINES_SQL = "SELECT DISTINCT value FROM user_visit_action"

DUPLICATE_LOG_LINES_SQL = "SELECT value, count(*) AS n FROM user_visit_action GROUP BY 1 HAVING count(*) >= 2"
