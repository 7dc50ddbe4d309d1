"""The raw tables of the workload, one Parquet table per source under a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

USER_VISIT_ACTION = "user_visit_action"
AD_CLICK_MESSAGES = "ad_click_messages"
AGENT_LOG = "agent_log"
TEXT_FILES = "text_files"
PEOPLE = "people"
PRODUCT_INFO = "product_info"
CITY_INFO = "city_info"
BLACK_LIST = "black_list"
USER_AD_COUNT = "user_ad_count"
AREA_CITY_AD_COUNT = "area_city_ad_count"


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table, usable as a file-stream source path.

    The streaming file source wants a folder or a glob; a glob also works when the table is a
    single Parquet file rather than a folder of part files.
    """
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parque[t]")
