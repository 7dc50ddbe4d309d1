"""People reports over JSON lines, and the named SQL functions they expose.

``prefix_name`` is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``): Spark inlines its
body, so it runs as a built-in expression. The truncated mean is a composition of built-in
aggregates (``sum(x) div count(x)``), which aggregates partially in every task; the pandas
aggregate ``avg_age`` is registered as well for SQL users who call it by name on modest groups.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adpulse.operators.ingest import VALID_PEOPLE_CTE, load_people, parse_people_lines
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.files import write_with_quarantine

PEOPLE_VIEW = "people_rows"

# The aggregate runs in Python workers; ship it by value so executors need only pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def truncated_mean(ref: str) -> Column:
    """Mean of the non-NULL values of ``ref`` truncated toward zero; NULL when there are none.

    ``ref`` is a column reference, possibly a field of a struct (``person.age``), so the same
    aggregate serves plain columns and whole records.
    """
    return F.expr(f"cast(sum(cast({ref} as decimal(38, 0))) div nullif(count({ref}), 0) as bigint)")


def _avg_age_of(ages: pa.Array) -> int | None:
    known = ages.drop_null().to_pylist()
    if not known:
        return None
    total, n = sum(known), len(known)
    q = abs(total) // n
    return q if total >= 0 else -q


def register_people_functions(spark: SparkSession) -> None:
    """Make ``prefix_name(string)`` and ``avg_age(bigint)`` callable by name from SQL."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION prefix_name(name STRING) RETURNS STRING "
        "RETURN concat('NAME-', coalesce(name, 'null'))"
    )
    spark.udf.register("avg_age", arrow_udf(_avg_age_of, "bigint"))


def _people_view(spark: SparkSession, tables_dir: str) -> str:
    load_people(spark, tables_dir).createOrReplaceTempView(PEOPLE_VIEW)
    return PEOPLE_VIEW


def ingest_people(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the fixed people schema in one pass, writing valid rows and a quarantine of lines
    that are not JSON objects; return the valid rows as written."""
    out_dir = out_dir or new_work_dir(spark, "ingest_people")
    parsed = parse_people_lines(tables.read_table(spark, tables_dir, tables.PEOPLE))
    return write_with_quarantine(parsed.labeled, out_dir).select("username", "age")


def people_over_age(spark: SparkSession, tables_dir: str, min_age: int = 100) -> DataFrame:
    """People whose age is over ``min_age`` (NULL ages never qualify)."""
    return load_people(spark, tables_dir).select("username", "age").where(F.col("age") > min_age)


def people_avg_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the truncated mean age of all people (``avg_age`` is also registered for SQL)."""
    register_people_functions(spark)
    view = _people_view(spark, tables_dir)
    return spark.table(view).select(truncated_mean("age").alias("avg_age"))


def prefixed_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's age with 'NAME-' + username, through the registered SQL function."""
    register_people_functions(spark)
    view = _people_view(spark, tables_dir)
    return spark.sql(f"SELECT age, prefix_name(username) AS name FROM {view}")


PEOPLE_OVER_AGE_SQL = f"WITH {VALID_PEOPLE_CTE}\nSELECT username, age FROM people_rows WHERE age > 100"

PEOPLE_AVG_AGE_SQL = f"""WITH {VALID_PEOPLE_CTE}
SELECT CAST(CASE WHEN count(age) = 0 THEN NULL
                 WHEN sum(age) >= 0 THEN sum(age) // count(age)
                 ELSE -((-sum(age)) // count(age)) END AS BIGINT) AS avg_age
FROM people_rows"""

PREFIXED_USERNAMES_SQL = f"WITH {VALID_PEOPLE_CTE}\nSELECT age, 'NAME-' || coalesce(username, 'null') AS name FROM people_rows"

LOAD_PEOPLE_SQL = f"WITH {VALID_PEOPLE_CTE}\nSELECT username, age FROM people_rows"
