"""Structured Streaming jobs over the ad-click topic.

Every job decodes the topic with the same parser as the batch reports, keeps its progress in a
checkpoint under its work folder, and writes results through replay-safe tables
(:class:`~adpulse.streaming.state.VersionedTable`). Started with ``availableNow`` a job drains
the backlog, commits and stops by itself; started with a processing-time trigger it runs
continuously. Each ``(spark, tables_dir)`` entry point runs the job to completion over the
topic table and returns the job's final table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.ingest import CLICK_COLUMNS, VALID_CLICKS_CTE, parse_click_records
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.streaming.sources import LINE_SCHEMA, click_topic_of, run_available, table_stream, topic_stream
from adpulse.streaming.state import VersionedTable

BAN_THRESHOLD = 30
USER_AD_KEYS = ["dt", "userid", "adid"]
AREA_KEYS = ["dt", "area", "city", "adid"]
USER_AD_SCHEMA = "dt string, userid string, adid string, count bigint"
AREA_SCHEMA = "dt string, area string, city string, adid string, count bigint"


def _start(stream: DataFrame, work_dir: str, handler, output_mode: str = "append", trigger: dict | None = None):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _clicks(spark: SparkSession, tables_dir: str, source: str | None, max_files_per_trigger: int | None) -> DataFrame:
    records = topic_stream(spark, source or click_topic_of(tables_dir), max_files_per_trigger=max_files_per_trigger)
    return parse_click_records(records).valid


# ---------------------------------------------------------------------------------------------
# Click-abuse blacklist
# ---------------------------------------------------------------------------------------------


def stored_for_days_of(counts: VersionedTable, fresh: DataFrame, batch_id: int) -> DataFrame:
    """The stored counts of the days that ``fresh`` has clicks on; a batch has few, however long the history."""
    days = [row.dt for row in fresh.select("dt").distinct().collect()]
    return counts.read(fresh.sparkSession, before=batch_id).where(F.col("dt").isin(days))


def _blacklist_batch(black: VersionedTable, counts: VersionedTable, threshold: int, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    listed = black.read(spark, before=batch_id).select("userid")
    kept = batch.join(listed, "userid", "left_anti")
    fresh = kept.groupBy(*USER_AD_KEYS).agg(F.count(F.lit(1)).alias("n")).persist()
    merged = (
        fresh.join(stored_for_days_of(counts, fresh, batch_id), USER_AD_KEYS, "left")
        .select(*USER_AD_KEYS, "n", F.coalesce("count", F.lit(0)).alias("prior"))
        .persist()
    )
    try:
        to_store = merged.where(F.col("n") < threshold).select(*USER_AD_KEYS, (F.col("prior") + F.col("n")).alias("count"))
        banned = (
            merged.where((F.col("n") >= threshold) | (F.col("prior") + F.col("n") >= threshold))
            .select("userid")
            .distinct()
            .join(listed, "userid", "left_anti")
            .withColumn("listed", F.lit(True))
        )
        counts.write_batch(to_store, batch_id)
        black.write_batch(banned, batch_id)
    finally:
        merged.unpersist()
        fresh.unpersist()
    counts.maybe_snapshot(spark, batch_id)
    black.maybe_snapshot(spark, batch_id)


def start_ad_blacklist(
    clicks: DataFrame,
    work_dir: str,
    prior_black: DataFrame,
    prior_counts: DataFrame,
    threshold: int = BAN_THRESHOLD,
    trigger: dict | None = None,
):
    """Start the blacklist job over a stream of decoded clicks; returns the streaming query.

    Per micro-batch: read the current blacklist, drop clicks of listed users, count the rest per
    (day, user, ad). A batch count of ``threshold`` or more lists the user without storing the
    count; a smaller count is added to the stored count, and the user is listed once that total
    reaches ``threshold``. Nobody is ever removed. State lives in ``<work_dir>/black_list`` and
    ``<work_dir>/user_ad_count``.
    """
    black = VersionedTable(f"{work_dir}/black_list", ["userid"], ["listed"], "userid string, listed boolean")
    counts = VersionedTable(f"{work_dir}/user_ad_count", USER_AD_KEYS, ["count"], USER_AD_SCHEMA)
    spark = clicks.sparkSession
    if not black.is_initialized(spark):
        black.initialize(prior_black.select("userid", F.lit(True).alias("listed")))
    if not counts.is_initialized(spark):
        counts.initialize(prior_counts.select(*USER_AD_KEYS, "count"))
    keyed = clicks.select("dt", F.col("user_id").cast("string").alias("userid"), F.col("ad_id").cast("string").alias("adid"))
    query = _start(keyed, work_dir, partial(_blacklist_batch, black, counts, threshold), trigger=trigger)
    return query, black, counts


def ad_blacklist(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Run the blacklist job over the whole topic; returns the final blacklist (one row per user)."""
    work_dir = work_dir or new_work_dir(spark, "ad_blacklist")
    query, black, _ = start_ad_blacklist(
        _clicks(spark, tables_dir, source, max_files_per_trigger),
        work_dir,
        tables.read_table(spark, tables_dir, tables.BLACK_LIST),
        tables.read_table(spark, tables_dir, tables.USER_AD_COUNT),
        threshold,
    )
    run_available(query)
    return black.read(spark).select("userid")


def ad_blacklist_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored (day, user, ad) counts kept by a blacklist job run in ``work_dir``."""
    return VersionedTable(f"{work_dir}/user_ad_count", USER_AD_KEYS, ["count"], USER_AD_SCHEMA).read(spark)


def ad_blacklist_stored_counts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Run the blacklist job over the topic; return its stored (day, user, ad) counts.

    The second output of the job beside the blacklist. Unlike the blacklist, stored counts
    depend on where micro-batches start and end (a ban stops later additions).
    """
    work_dir = work_dir or new_work_dir(spark, "ad_blacklist")
    ad_blacklist(spark, tables_dir, work_dir, source, max_files_per_trigger, threshold)
    return ad_blacklist_counts(spark, work_dir)


# ---------------------------------------------------------------------------------------------
# Running daily totals per area, city and ad
# ---------------------------------------------------------------------------------------------


def start_ad_daily_counts(clicks: DataFrame, work_dir: str, prior_counts: DataFrame, trigger: dict | None = None):
    """Start the daily totals job; returns (query, table).

    The stored counts enter the stream once, as its first rows, so Spark's state store holds the
    full total of every (day, area, city, ad) key. Each micro-batch touches only the keys of its own
    clicks and stores their new totals; it never reads the stored table. Absolute values make a
    replayed batch rewrite the same rows instead of adding twice. No watermark: a record counts
    however late it arrives, and the state is bounded by the number of keys per day.
    """
    table = VersionedTable(f"{work_dir}/area_city_ad_count", AREA_KEYS, ["count"], AREA_SCHEMA)
    spark = clicks.sparkSession
    if not table.is_initialized(spark):
        table.initialize(prior_counts.select(*AREA_KEYS, "count"))
    ad = F.col("ad_id").cast("string").alias("adid")
    rows = clicks.select("dt", "area", "city", ad, F.lit(1).cast("bigint").alias("count"))
    rows = rows.union(table_stream(spark, table.initial_path, AREA_SCHEMA))
    totals = rows.groupBy(*AREA_KEYS).agg(F.sum("count").alias("count"))
    handler = _upsert_handler(table, [*AREA_KEYS, "count"])
    return _start(totals, work_dir, handler, output_mode="update", trigger=trigger), table


def ad_daily_counts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the daily totals job over the whole topic; returns the stored totals table."""
    work_dir = work_dir or new_work_dir(spark, "ad_daily_counts")
    query, table = start_ad_daily_counts(
        _clicks(spark, tables_dir, source, max_files_per_trigger),
        work_dir,
        tables.read_table(spark, tables_dir, tables.AREA_CITY_AD_COUNT),
    )
    run_available(query)
    return table.read(spark)


def ad_stream_drain(spark: SparkSession, tables_dir: str, work_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Graceful stop: process everything already in the topic, commit it, exit; return the totals.

    ``availableNow`` fixes the backlog when the query starts, processes it in as many batches as
    the source limits allow, commits each to the checkpoint and then stops on its own; records
    arriving later wait for the next run, and a second run with nothing new changes nothing.
    """
    return ad_daily_counts(spark, tables_dir, work_dir=work_dir, source=source)


# ---------------------------------------------------------------------------------------------
# Windowed views
# ---------------------------------------------------------------------------------------------


def _upsert_handler(table: VersionedTable, select_cols):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.select(*select_cols), batch_id)
        table.maybe_snapshot(batch.sparkSession, batch_id)

    return handle


def start_ad_click_trend(
    clicks: DataFrame,
    work_dir: str,
    by_ad: bool = False,
    length: str = "60 seconds",
    slide: str = "10 seconds",
    bucket_ms: int = 10_000,
    trigger: dict | None = None,
):
    """Start counting a stream of decoded clicks per event-time bucket in sliding windows of arrival.

    Returns (query, table). With ``by_ad`` every ad is counted by itself. There is no watermark,
    so a record counts however late it is read; a late record stays in its own event-time bucket.
    A restart in the same ``work_dir`` goes on with the windows as they were.
    """
    bucket = F.expr(f"unix_millis(event_time) div {bucket_ms} * {bucket_ms}").alias("bucket_ms")
    ad = ["ad_id"] if by_ad else []
    windowed = clicks.groupBy(F.window("arrival", length, slide), bucket, *ad).agg(F.count(F.lit(1)).alias("n"))
    keys = ["window_end", "bucket_ms", *ad]
    schema = f"window_end timestamp, bucket_ms bigint, {'ad_id bigint, ' if by_ad else ''}n bigint"
    table = VersionedTable(f"{work_dir}/trend", keys, ["n"], schema)
    handler = _upsert_handler(table, [F.col("window.end").alias("window_end"), "bucket_ms", *ad, "n"])
    return _start(windowed, work_dir, handler, output_mode="update", trigger=trigger), table


def ad_click_trend(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    **windows,
) -> DataFrame:
    """Clicks per 10-second event-time bucket in sliding one-minute windows placed by arrival.

    Returns (window_end, bucket_ms, n) in window and bucket order. ``windows`` are the options
    of :func:`start_ad_click_trend`.
    """
    work_dir = work_dir or new_work_dir(spark, "ad_click_trend")
    clicks = _clicks(spark, tables_dir, source, max_files_per_trigger)
    query, table = start_ad_click_trend(clicks, work_dir, **windows)
    run_available(query)
    return table.read(spark).orderBy("window_end", "bucket_ms")


def ad_click_trend_by_ad(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The click trend of every single ad: (window_end, bucket_ms, ad_id, n) in window and bucket order."""
    return ad_click_trend(spark, tables_dir, by_ad=True, **options)


def hourly_ad_clicks_by_area(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clicks per area in one-hour tumbling event-time windows; every record counts however late.

    No watermark, so no record is dropped; the state holds one count per (hour, area).
    """
    work_dir = work_dir or new_work_dir(spark, "hourly_ad_clicks_by_area")
    clicks = _clicks(spark, tables_dir, source, max_files_per_trigger)
    hourly = clicks.groupBy(F.window("event_time", "1 hour"), "area").agg(F.count(F.lit(1)).alias("clicks"))
    table = VersionedTable(f"{work_dir}/hourly", ["window_start", "area"], ["clicks"], "window_start timestamp, area string, clicks bigint")
    handler = _upsert_handler(table, [F.col("window.start").alias("window_start"), "area", "clicks"])
    run_available(_start(hourly, work_dir, handler, output_mode="update"))
    return table.read(spark)


def stream_tumbling_line_count(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    length: str = "6 seconds",
) -> DataFrame:
    """Records with identical value bytes per six-second tumbling window of arrival time."""
    work_dir = work_dir or new_work_dir(spark, "stream_tumbling_line_count")
    records = topic_stream(spark, source or click_topic_of(tables_dir), max_files_per_trigger=max_files_per_trigger)
    counted = (
        records.groupBy(F.window("timestamp", length), "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    table = VersionedTable(f"{work_dir}/lines", ["window_start", "value"], ["window_end", "n"], "window_start timestamp, value binary, window_end timestamp, n bigint")
    handler = _upsert_handler(
        table, [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "value", "n"]
    )
    run_available(_start(counted, work_dir, handler, output_mode="update"))
    return table.read(spark).select("window_start", "window_end", "value", "n")


# ---------------------------------------------------------------------------------------------
# Ingestion, monitoring and publishing
# ---------------------------------------------------------------------------------------------


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _ingest_batch(clicks_path: str, quarantine_path: str, batch: DataFrame, batch_id: int) -> None:
    parsed = parse_click_records(batch)
    _write_partition(parsed.valid, clicks_path, batch_id)
    _write_partition(parsed.rejected, quarantine_path, batch_id)


def start_click_ingestion(records: DataFrame, work_dir: str, trigger: dict | None = None):
    """Start appending decoded clicks to ``<work_dir>/clicks`` and rejects to ``<work_dir>/quarantine``.

    Each micro-batch lands in its own ``batch_id`` partition, overwritten on replay, and the
    checkpoint records which offsets were committed: a restart resumes after the last committed
    batch, so no record is lost or written twice.
    """
    handler = partial(_ingest_batch, f"{work_dir}/clicks", f"{work_dir}/quarantine")
    return _start(records, work_dir, handler, trigger=trigger)


def ad_stream_resume(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the whole topic into the clicks table; returns that table."""
    work_dir = work_dir or new_work_dir(spark, "ad_stream_resume")
    records = topic_stream(spark, source or click_topic_of(tables_dir), max_files_per_trigger=max_files_per_trigger)
    run_available(start_click_ingestion(records, work_dir))
    return spark.read.parquet(f"{work_dir}/clicks").select(*CLICK_COLUMNS)


def _preview_batch(path: str, rows: int, batch: DataFrame, batch_id: int) -> None:
    _write_partition(batch.limit(rows), path, batch_id)


def stream_preview(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    rows: int = 10,
) -> DataFrame:
    """The first ``rows`` decoded clicks of every micro-batch, kept per batch for monitoring."""
    work_dir = work_dir or new_work_dir(spark, "stream_preview")
    clicks = _clicks(spark, tables_dir, source, max_files_per_trigger)
    run_available(_start(clicks, work_dir, partial(_preview_batch, f"{work_dir}/preview", rows)))
    return spark.read.parquet(f"{work_dir}/preview")


def join_line_streams(left: DataFrame, right: DataFrame, slice_length: str = "3 seconds") -> DataFrame:
    """Inner join of two streams of topic records with equal values in the same slice of arrival time.

    There is no watermark: records of one slice pair up however far apart they are read. Output:
    slice_start, value, and partition and offset of both records.
    """

    def side(records: DataFrame, name: str) -> DataFrame:
        slice_start = F.window("timestamp", slice_length).start
        return records.select(
            slice_start.alias(f"{name}_slice"),
            F.col("value").alias(f"{name}_value"),
            F.col("partition").alias(f"{name}_partition"),
            F.col("offset").alias(f"{name}_offset"),
        )

    same = (F.col("left_slice") == F.col("right_slice")) & (F.col("left_value") == F.col("right_value"))
    pairs = side(left, "left").join(side(right, "right"), same, "inner")
    ends = ("left_partition", "left_offset", "right_partition", "right_offset")
    return pairs.select(F.col("left_slice").alias("slice_start"), F.col("left_value").alias("value"), *ends)


JOINED_SCHEMA = (
    "slice_start timestamp, value binary, left_partition int, left_offset bigint, right_partition int, right_offset bigint"
)


def run_line_join(spark: SparkSession, joined: DataFrame, work_dir: str) -> DataFrame:
    """Append a joined stream to ``<work_dir>/joined`` until the inputs are drained; read it back."""
    query = (
        joined.writeStream.format("parquet")
        .option("path", f"{work_dir}/joined")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(JOINED_SCHEMA).parquet(f"{work_dir}/joined")


def stream_join_lines(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pairs of equal records that two feeds of the topic, even and odd partitions, got at about the same time."""
    work_dir = work_dir or new_work_dir(spark, "stream_join_lines")
    feed = lambda: topic_stream(spark, source or click_topic_of(tables_dir), max_files_per_trigger=max_files_per_trigger)
    left, right = feed().where("partition % 2 = 0"), feed().where("partition % 2 != 0")
    return run_line_join(spark, join_line_streams(left, right), work_dir)


STREAM_JOIN_LINES_SQL = """
WITH records AS (
    SELECT to_timestamp(floor(epoch(timestamp) / 3) * 3)::TIMESTAMP AS slice_start, value, partition, "offset" FROM ad_click_messages
)
SELECT l.slice_start, l.value, l.partition, l."offset", r.partition, r."offset"
FROM records l JOIN records r ON l.slice_start = r.slice_start AND l.value = r.value
WHERE l.partition % 2 = 0 AND r.partition % 2 <> 0"""


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Keyless topic records ``ts,area,city,user,ad`` (epoch ms and plain decimal ids)."""
    value = F.concat_ws(
        ",",
        F.unix_millis("event_time").cast("string"),
        F.col("area"),
        F.col("city"),
        F.col("user_id").cast("string"),
        F.col("ad_id").cast("string"),
    )
    return clicks.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_ad_clicks(spark: SparkSession, tables_dir: str, work_dir: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Encode the decoded clicks back into topic records; publish to a broker or a staged folder.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the records go to the broker;
    otherwise they are staged as Parquet (key, value) files, read back and returned.
    """
    from adpulse.operators.ingest import parse_ad_clicks

    records = encode_clicks(parse_ad_clicks(spark, tables_dir))
    if kafka_options:
        records.write.format("kafka").options(**kafka_options).save()
        return records
    work_dir = work_dir or new_work_dir(spark, "publish_ad_clicks")
    records.write.mode("overwrite").parquet(f"{work_dir}/records")
    return spark.read.parquet(f"{work_dir}/records")


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL for the final tables of the jobs above
# ---------------------------------------------------------------------------------------------

AD_BLACKLIST_SQL = f"""WITH {VALID_CLICKS_CTE},
fresh AS (SELECT dt, CAST(user_id AS VARCHAR) AS userid, CAST(ad_id AS VARCHAR) AS adid, count(*) AS n FROM clicks GROUP BY ALL)
SELECT userid FROM black_list
UNION
SELECT f.userid FROM fresh f LEFT JOIN user_ad_count s ON s.dt = f.dt AND s.userid = f.userid AND s.adid = f.adid
WHERE coalesce(s."count", 0) + f.n >= 30"""

# Stored counts when the whole topic arrives as one micro-batch.
AD_BLACKLIST_STORED_COUNTS_SQL = f"""WITH {VALID_CLICKS_CTE},
fresh AS (
    SELECT dt, CAST(user_id AS VARCHAR) AS userid, CAST(ad_id AS VARCHAR) AS adid, count(*) AS n
    FROM clicks WHERE CAST(user_id AS VARCHAR) NOT IN (SELECT userid FROM black_list) GROUP BY ALL
)
SELECT coalesce(f.dt, s.dt) AS dt, coalesce(f.userid, s.userid) AS userid, coalesce(f.adid, s.adid) AS adid,
       CASE WHEN f.n < 30 THEN coalesce(s."count", 0) + f.n ELSE s."count" END AS "count"
FROM fresh f FULL OUTER JOIN user_ad_count s ON s.dt = f.dt AND s.userid = f.userid AND s.adid = f.adid
WHERE f.n IS NULL OR f.n < 30 OR s."count" IS NOT NULL"""

AD_DAILY_COUNTS_SQL = f"""WITH {VALID_CLICKS_CTE},
fresh AS (SELECT dt, area, city, CAST(ad_id AS VARCHAR) AS adid, count(*) AS n FROM clicks GROUP BY ALL)
SELECT coalesce(f.dt, s.dt) AS dt, coalesce(f.area, s.area) AS area, coalesce(f.city, s.city) AS city,
       coalesce(f.adid, s.adid) AS adid, coalesce(s."count", 0) + coalesce(f.n, 0) AS "count"
FROM fresh f FULL OUTER JOIN area_city_ad_count s
  ON s.dt = f.dt AND s.area = f.area AND s.city = f.city AND s.adid = f.adid"""

AD_CLICK_TREND_SQL = f"""WITH {VALID_CLICKS_CTE},
placed AS (
    SELECT epoch_ms(arrival) // 10000 * 10000 - 10000 * unnest(range(0, 6)) AS window_start_ms,
           epoch_ms(event_time) // 10000 * 10000 AS bucket_ms
    FROM clicks
)
SELECT epoch_ms(window_start_ms + 60000) AS window_end, bucket_ms, count(*) AS n FROM placed GROUP BY ALL"""

AD_CLICK_TREND_BY_AD_SQL = f"""WITH {VALID_CLICKS_CTE},
placed AS (
    SELECT epoch_ms(arrival) // 10000 * 10000 - 10000 * unnest(range(0, 6)) AS window_start_ms,
           epoch_ms(event_time) // 10000 * 10000 AS bucket_ms, ad_id
    FROM clicks
)
SELECT epoch_ms(window_start_ms + 60000) AS window_end, bucket_ms, ad_id, count(*) AS n FROM placed GROUP BY ALL"""

HOURLY_AD_CLICKS_BY_AREA_SQL = f"""WITH {VALID_CLICKS_CTE}
SELECT date_trunc('hour', event_time) AS window_start, area, count(*) AS clicks FROM clicks GROUP BY ALL"""

STREAM_TUMBLING_LINE_COUNT_SQL = """
SELECT epoch_ms(epoch_ms(timezone('UTC', "timestamp")) // 6000 * 6000) AS window_start,
       epoch_ms(epoch_ms(timezone('UTC', "timestamp")) // 6000 * 6000 + 6000) AS window_end,
       value, count(*) AS n
FROM ad_click_messages GROUP BY ALL"""

PARSE_AD_CLICKS_SQL = f"""WITH {VALID_CLICKS_CTE}
SELECT topic, "partition", "offset", event_time, arrival, dt, area, city, user_id, ad_id FROM clicks"""

PUBLISH_AD_CLICKS_SQL = f"""WITH {VALID_CLICKS_CTE}
SELECT CAST(NULL AS BLOB) AS key,
       CAST(epoch_ms(event_time) AS VARCHAR) || ',' || area || ',' || city || ',' || CAST(user_id AS VARCHAR) || ','
       || CAST(ad_id AS VARCHAR) AS value
FROM clicks"""
