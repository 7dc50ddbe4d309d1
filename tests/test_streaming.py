import ast
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from adpulse.operators import ingest
from adpulse.plans import ads, corpus, people, products
from adpulse.streaming import ad_jobs, word_jobs
from adpulse.streaming.sources import run_available, topic_stream
from tests.conftest import assert_same, rows_of, sql_rows

CASES = [
    (ad_jobs.ad_blacklist, ad_jobs.AD_BLACKLIST_SQL),
    (ad_jobs.ad_blacklist_stored_counts, ad_jobs.AD_BLACKLIST_STORED_COUNTS_SQL),
    (ad_jobs.ad_daily_counts, ad_jobs.AD_DAILY_COUNTS_SQL),
    (ad_jobs.ad_stream_drain, ad_jobs.AD_DAILY_COUNTS_SQL),
    (ad_jobs.ad_click_trend, ad_jobs.AD_CLICK_TREND_SQL),
    (ad_jobs.hourly_ad_clicks_by_area, ad_jobs.HOURLY_AD_CLICKS_BY_AREA_SQL),
    (ad_jobs.stream_tumbling_line_count, ad_jobs.STREAM_TUMBLING_LINE_COUNT_SQL),
    (ad_jobs.ad_stream_resume, ad_jobs.PARSE_AD_CLICKS_SQL),
    (ad_jobs.publish_ad_clicks, ad_jobs.PUBLISH_AD_CLICKS_SQL),
    (ingest.parse_ad_clicks, ad_jobs.PARSE_AD_CLICKS_SQL),
    (ingest.parse_ad_log, ingest.PARSE_AD_LOG_SQL),
    (ads.ingest_ad_log, ingest.PARSE_AD_LOG_SQL),
    (word_jobs.stream_running_word_count, corpus.STREAM_RUNNING_WORD_COUNT_SQL),
    (products.zip_product_orders, products.ZIP_PRODUCT_ORDERS_SQL),
    (people.ingest_people, people.LOAD_PEOPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def stage(table: pa.Table, pieces: int, order_by: str | None = None) -> str:
    """Split a table into ``pieces`` files with rising modification times, as files arriving in turn."""
    folder = tempfile.mkdtemp(prefix="adpulse-stage-")
    if order_by:
        table = table.take(pc.sort_indices(table, [(order_by, "ascending")]))
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def staged_topic(tables_dir: str, pieces: int) -> str:
    return stage(pq.read_table(os.path.join(tables_dir, "ad_click_messages.parquet")), pieces, "timestamp")


def test_blacklist_is_the_same_over_many_batches(spark, sf001):
    source = staged_topic(sf001, 6)
    got = ad_jobs.ad_blacklist(spark, sf001, source=source, max_files_per_trigger=1)
    assert rows_of(got) == sql_rows(sf001, ad_jobs.AD_BLACKLIST_SQL)


def test_daily_counts_are_the_same_over_many_batches_and_a_rerun(spark, sf001):
    source = staged_topic(sf001, 5)
    work = tempfile.mkdtemp(prefix="adpulse-work-")
    first = rows_of(ad_jobs.ad_daily_counts(spark, sf001, work_dir=work, source=source, max_files_per_trigger=1))
    assert first == sql_rows(sf001, ad_jobs.AD_DAILY_COUNTS_SQL)
    again = rows_of(ad_jobs.ad_daily_counts(spark, sf001, work_dir=work, source=source, max_files_per_trigger=1))
    assert again == first


def test_ingestion_resumes_after_a_stop_without_loss_or_duplicates(spark, sf001):
    source = staged_topic(sf001, 4)
    work = tempfile.mkdtemp(prefix="adpulse-work-")
    first = ad_jobs.start_click_ingestion(
        topic_stream(spark, source, max_files_per_trigger=1), work, trigger={"processingTime": "2 seconds"}
    )
    deadline = time.time() + 120
    while not [p for p in first.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial_rows = spark.read.parquet(f"{work}/clicks").count()
    assert 0 < partial_rows < 17964
    run_available(ad_jobs.start_click_ingestion(topic_stream(spark, source, max_files_per_trigger=1), work))
    got = spark.read.parquet(f"{work}/clicks").select(*ingest.CLICK_COLUMNS)
    assert_same(got, sf001, ad_jobs.PARSE_AD_CLICKS_SQL)


def test_running_word_count_ignores_batch_boundaries(spark, sf001):
    source = stage(pq.read_table(os.path.join(sf001, "text_files.parquet")), 7, "path")
    got = word_jobs.stream_running_word_count(spark, sf001, source=source, max_files_per_trigger=2)
    assert rows_of(got) == sql_rows(sf001, corpus.WORD_COUNT_SQL)


def test_per_batch_word_count_resets_each_batch(spark, sf001):
    source = stage(pq.read_table(os.path.join(sf001, "text_files.parquet")), 3, "path")
    got = word_jobs.stream_word_count_per_batch(spark, sf001, source=source, max_files_per_trigger=1)
    assert got.select("batch_id").distinct().count() == 3
    totals = {}
    for r in got.collect():
        totals[r.word] = totals.get(r.word, 0) + r.n
    assert totals == {w: n for (w, n), c in sql_rows(sf001, corpus.WORD_COUNT_SQL).items() for _ in range(c)}


def _click_batches(spark, batches):
    """Made-up topic records for the ban rules: each inner list is one arriving file of (user, ad, clicks)."""
    folder = tempfile.mkdtemp(prefix="adpulse-clicks-")
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for user, ad, clicks in batch:
            for _ in range(clicks):
                offset += 1
                value = f"1772409600000,North,Vashiol Bay,{user},{ad}".encode()
                rows.append(("t", 0, offset, 1772409600000 + offset, None, value))
        table = pa.table(
            {
                "topic": pa.array([r[0] for r in rows], pa.string()),
                "partition": pa.array([r[1] for r in rows], pa.int32()),
                "offset": pa.array([r[2] for r in rows], pa.int64()),
                "timestamp": pa.array([r[3] * 1000 for r in rows], pa.timestamp("us", tz="UTC")),
                "key": pa.array([r[4] for r in rows], pa.binary()),
                "value": pa.array([r[5] for r in rows], pa.binary()),
            }
        )
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _run_ban(spark, batches):
    source = _click_batches(spark, batches)
    work = tempfile.mkdtemp(prefix="adpulse-work-")
    empty_black = spark.createDataFrame([], "userid string")
    empty_counts = spark.createDataFrame([], "dt string, userid string, adid string, count bigint")
    clicks = ingest.parse_click_records(topic_stream(spark, source, max_files_per_trigger=1)).valid
    query, black, counts = ad_jobs.start_ad_blacklist(clicks, work, empty_black, empty_counts, threshold=30)
    run_available(query)
    listed = {r.userid for r in black.read(spark).collect()}
    stored = {(r.userid, r.adid): r["count"] for r in counts.read(spark).collect()}
    return listed, stored


def test_ban_in_one_batch_stores_nothing(spark):
    assert _run_ban(spark, [[(7, 1, 30)]]) == ({"7"}, {})


def test_ban_accumulates_across_batches(spark):
    assert _run_ban(spark, [[(7, 1, 20)], [(7, 1, 15)], [(7, 1, 5)]]) == ({"7"}, {("7", "1"): 35})


def test_big_batch_count_is_not_stored_but_others_are(spark):
    assert _run_ban(spark, [[(7, 1, 30), (7, 2, 4)]]) == ({"7"}, {("7", "2"): 4})


@pytest.mark.parametrize(
    "job,sql",
    [
        (ad_jobs.ad_click_trend, ad_jobs.AD_CLICK_TREND_SQL),
        (ad_jobs.hourly_ad_clicks_by_area, ad_jobs.HOURLY_AD_CLICKS_BY_AREA_SQL),
        (ad_jobs.stream_tumbling_line_count, ad_jobs.STREAM_TUMBLING_LINE_COUNT_SQL),
    ],
    ids=["trend", "hourly", "tumbling"],
)
def test_windowed_jobs_are_the_same_over_many_batches(spark, sf001, job, sql):
    source = staged_topic(sf001, 6)
    got = job(spark, sf001, source=source, max_files_per_trigger=1)
    assert rows_of(got) == sql_rows(sf001, sql)


def test_quarantines_hold_every_rejected_line(spark, odd):
    out = tempfile.mkdtemp(prefix="adpulse-people-")
    people.ingest_people(spark, odd, out_dir=out)
    total = spark.read.parquet(f"{odd}/people.parquet").count()
    written = spark.read.parquet(out)
    assert written.count() == total
    assert written.where("status = 'rejected'").where("reason IS NULL OR line IS NULL").count() == 0
    out = tempfile.mkdtemp(prefix="adpulse-adlog-")
    ads.ingest_ad_log(spark, odd, out_dir=out)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{odd}/agent_log.parquet").count()


def test_running_word_count_resumes_its_state_after_a_restart(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "text_files.parquet"))
    folder = tempfile.mkdtemp(prefix="adpulse-arrivals-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    work = tempfile.mkdtemp(prefix="adpulse-work-")
    word_jobs.stream_running_word_count(spark, sf001, work_dir=work, source=folder)
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    got = word_jobs.stream_running_word_count(spark, sf001, work_dir=work, source=folder)
    assert rows_of(got) == sql_rows(sf001, corpus.WORD_COUNT_SQL)


def test_hourly_windows_resume_their_state_after_a_restart(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "ad_click_messages.parquet"))
    table = table.take(pc.sort_indices(table, [("timestamp", "ascending")]))
    folder = tempfile.mkdtemp(prefix="adpulse-arrivals-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    work = tempfile.mkdtemp(prefix="adpulse-work-")
    ad_jobs.hourly_ad_clicks_by_area(spark, sf001, work_dir=work, source=folder)
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    got = ad_jobs.hourly_ad_clicks_by_area(spark, sf001, work_dir=work, source=folder)
    assert rows_of(got) == sql_rows(sf001, ad_jobs.HOURLY_AD_CLICKS_BY_AREA_SQL)
