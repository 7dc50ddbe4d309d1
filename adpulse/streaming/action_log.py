"""Following the growing folder of raw action logs into a clean table of actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.ingest import ACTION_COLUMNS, VALID_ACTIONS_CTE, parse_action_lines
from adpulse.sources import files
from adpulse.streaming.sources import line_stream, run_available


def _once(lines: DataFrame) -> DataFrame:
    """Every parsed row and every rejected line, each only the first time it comes."""
    labeled = parse_action_lines(lines).labeled
    valid = F.col("status") == "valid"
    rows = labeled.withColumn("line", F.when(~valid, F.col("line")))
    # The state holds 32 bytes a row: equal rows, nulls included, have the same text and so the same digest.
    text = F.to_json(F.struct("status", "line", *ACTION_COLUMNS))
    return rows.withColumn("digest", F.unhex(F.sha2(text, 256))).dropDuplicates(["digest"]).drop("digest")


def start_following(lines: DataFrame, work_dir: str, trigger: dict | None = None):
    """Start writing a stream of log lines to ``<work_dir>/log``; returns the streaming query.

    Each micro-batch has a folder of its own, split into valid rows and rejected lines with a
    reason, which a repeated attempt replaces. Which rows were seen before is part of the stream's
    checkpointed state, so chunks that are shipped again add nothing, however much later.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        files.write_by_status(batch, f"{work_dir}/log/batch_id={batch_id}")

    writer = _once(lines).writeStream.foreachBatch(store).option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def followed(spark: SparkSession, work_dir: str, status: str = "valid") -> DataFrame:
    """What has been written so far: the actions, or with ``status="rejected"`` lines and reasons."""
    labeled = parse_action_lines(spark.createDataFrame([], "value string")).labeled
    columns = ACTION_COLUMNS if status == "valid" else ["line", "reason"]
    return files.read_status(labeled, f"{work_dir}/log", status).select(*columns)


def follow_log(spark: SparkSession, log_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all log files that have arrived in ``log_dir`` since the last run; returns the actions table.

    Progress is kept in ``work_dir``. A run may be stopped at any moment; the next one goes on from
    there, and one without new files changes nothing.
    """
    run_available(start_following(line_stream(spark, log_dir, max_files_per_trigger), work_dir))
    return followed(spark, work_dir)


DISTINCT_ACTIONS_SQL = f"WITH {VALID_ACTIONS_CTE}\nSELECT DISTINCT {', '.join(ACTION_COLUMNS)} FROM actions"
