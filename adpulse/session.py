"""Session construction and the shared working folder.

Jobs that persist intermediate state (stream checkpoints, state tables, exported files) place it
under the folder named by ``spark.checkpoint.dir``: on a cluster that is a shared, durable store
that survives executor loss. The library never invents a machine-local folder; callers (tests,
local runs) set ``spark.checkpoint.dir`` themselves when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "adpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a session with the settings the jobs assume.

    UTC session time, adaptive execution with partition coalescing and skew-join splitting, and
    the web UI off. ``shuffle_partitions`` should be sized so one shuffle partition holds roughly
    100-200 MB at the target data size; adaptive execution then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Of a JSON object that repeats a key, the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Tables stored by user also serve joins on the user and another column without a shuffle.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.ui.enabled": "false",
        # Stream state that never expires belongs on disk, not on the executors' heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Remove checkpoint files of intermediates once nothing references them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The durable shared folder from ``spark.checkpoint.dir``; an error when it is unset."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared durable folder before running jobs that keep state"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/adpulse/{job}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder if the context has no directory yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/adpulse/rdd-checkpoints")
