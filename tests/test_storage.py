import tempfile
import uuid

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from adpulse.operators.ingest import parse_user_actions
from adpulse.plans import activity
from adpulse.streaming import action_log


def test_parsed_records_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    """A task that may keep a file of either status open needs no memory for its rows."""
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    parquet = DataFrameWriter.parquet

    def recorded(writer, path, *args, **options):
        seen.append(int(writer._spark.conf.get(setting)))
        return parquet(writer, path, *args, **options)

    line = "2026-03-02_1_s_1_2026-03-02 10:00:00_null_-1_-1_null_null_null_null_1"
    logged = spark.createDataFrame([(line,), ("no action",)], "value string")
    logged.write.parquet(f"{tmp_path}/user_visit_action.parquet")
    logged.write.text(f"{tmp_path}/logs")
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    assert activity.parse_user_actions_table(spark, str(tmp_path)).count() == 1
    assert action_log.follow_log(spark, f"{tmp_path}/logs", f"{tmp_path}/work").count() == 1
    assert seen and min(seen) >= 2 and spark.conf.get(setting) == before
