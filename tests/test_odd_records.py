"""Records that are rare in real logs. All values are made up for the tests."""

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adpulse.operators import ingest
from adpulse.operators.setops import with_position
from adpulse.plans import activity, people
from adpulse.streaming import ad_jobs

START = datetime(2026, 3, 2, 12)


def _topic(records):
    """One file per (value, arrival, partition), so that each can be a micro-batch of its own."""
    folder = tempfile.mkdtemp(prefix="adpulse-topic-")
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("key", pa.binary()), ("value", pa.binary())])
    for i, (value, arrival, partition) in enumerate(records):
        path = os.path.join(folder, f"part-{i}.parquet")
        row = {"topic": ["t"], "partition": [partition], "offset": [i], "timestamp": [arrival], "key": [None], "value": [value]}
        pq.write_table(pa.table(row, schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_records_read_an_hour_late_are_counted(spark):
    value = f"{int(START.timestamp() * 1000)},a,b,1,2".encode()
    topic = _topic([(value, START, 0), (value, START + timedelta(seconds=90), 0), (value, START - timedelta(hours=1), 0)])
    lines = ad_jobs.stream_tumbling_line_count(spark, "", source=topic, max_files_per_trigger=1)
    assert lines.agg(F.sum("n")).first()[0] == 3
    trend = ad_jobs.ad_click_trend(spark, "", source=topic, max_files_per_trigger=1)
    assert trend.agg(F.sum("n")).first()[0] == 18


def test_equal_lines_of_two_feeds_meet_within_a_slice(spark):
    second = timedelta(seconds=1)
    topic = _topic([(b"x", START, 0), (b"y", START, 1), (b"x", START + 2 * second, 1), (b"x", START + 3 * second, 1)])
    found = ad_jobs.stream_join_lines(spark, "", source=topic, max_files_per_trigger=1).collect()
    assert [(bytes(r.value), r.left_offset, r.right_offset) for r in found] == [(b"x", 0, 2)]


def test_positions_keep_every_row_and_column(spark):
    rows = spark.range(200_000, numPartitions=7).select((F.xxhash64("id") % 1000).alias("k"), F.col("id").alias("payload"))
    placed = with_position(rows, [F.col("k")]).agg(F.count("*"), F.count_distinct("payload"), F.min("position"), F.max("position"), F.count_distinct("position"))
    assert tuple(placed.first()) == (200_000, 200_000, 1, 200_000, 200_000)


def test_integers_are_exact(spark):
    texts = {"5": 5, "5\n": None, "5 ": None, "0" * 30 + "7": 7, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ingest.int64(F.col("t")).alias("v"))
    assert dict(map(tuple, rows.collect())) == texts
    assert spark.createDataFrame([(str(-(2**63)),)], "t string").select(ingest.epoch_ms(F.col("t"))).first()[0] is None


def test_people_lines(spark):
    lines = ['{"username":"a","age":3}', '{"username":"a","age":1.0}', '{"age":3} xyz', '{"age":3}{"age":4}', "[1]", '{"age":"3"}']
    parsed = ingest.parse_people_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert sorted((r.username or "", r.age or 0) for r in parsed.valid.collect()) == [("", 0), ("a", 0), ("a", 3)]
    assert parsed.rejected.count() == 3


def test_means_of_very_large_ages(spark):
    people.register_people_functions(spark)
    ages = spark.createDataFrame([(9 * 10**18,), (9 * 10**18 - 1,), (None,)], "age long")
    ages.createOrReplaceTempView("large_ages")
    assert ages.select(people.truncated_mean("age")).first()[0] == 9 * 10**18 - 1
    assert spark.sql("select avg_age(age) from large_ages").first()[0] == 9 * 10**18 - 1


def _log(lines):
    folder = tempfile.mkdtemp(prefix="adpulse-log-")
    pq.write_table(pa.table({"value": lines}), os.path.join(folder, "user_visit_action.parquet"), row_group_size=500)
    return folder


def test_a_log_without_valid_lines_is_an_empty_table(spark):
    assert activity.parse_user_actions_table(spark, _log(["no line", ""])).count() == 0


def test_samples_do_not_depend_on_file_splits(spark):
    folder, found = _log([str(i) for i in range(20_000)]), []
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append([sorted(r.value for r in f(spark, folder).collect()) for f in (activity.sample_action_lines, activity.resample_action_lines)])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and abs(len(found[0][0]) - 10_000) < 500 and abs(len(found[0][1]) - 40_000) < 1000
