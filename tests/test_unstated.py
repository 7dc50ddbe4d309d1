"""Queries whose result is random, approximate or open: checked by bounds, brute force and
made-up inputs rather than by expected-result SQL."""

import math
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adpulse.operators.ingest import parse_ad_clicks
from adpulse.plans import activity, ads
from adpulse.streaming import ad_jobs
from adpulse.streaming.sources import table_stream


def _raw_lines(spark, tables_dir):
    return Counter(r.value for r in spark.read.parquet(f"{tables_dir}/user_visit_action.parquet").collect())


def test_half_sample_bounds_subset_and_seed(spark, odd):
    source = _raw_lines(spark, odd)
    n = sum(source.values())
    first = Counter(r.value for r in activity.sample_action_lines(spark, odd, seed=7).collect())
    again = Counter(r.value for r in activity.sample_action_lines(spark, odd, seed=7).collect())
    assert first == again
    assert abs(sum(first.values()) - n / 2) <= 5 * math.sqrt(n / 4)
    assert all(source[line] >= c for line, c in first.items())


def test_resample_bounds_membership_and_seed(spark, odd):
    source = _raw_lines(spark, odd)
    n = sum(source.values())
    first = Counter(r.value for r in activity.resample_action_lines(spark, odd, seed=11).collect())
    assert first == Counter(r.value for r in activity.resample_action_lines(spark, odd, seed=11).collect())
    assert abs(sum(first.values()) - 2 * n) <= 5 * math.sqrt(2 * n)
    assert set(first) <= set(source)


def test_approximate_distinct_users_within_allowed_error(spark, sf001):
    approx = {(r.dt, r.ad_id): (r.users_approx, r.clicks) for r in ads.ad_daily_unique_users_approx(spark, sf001).collect()}
    exact = {
        (r.dt, r.ad_id): (r.users, r.clicks)
        for r in parse_ad_clicks(spark, sf001).groupBy("dt", "ad_id").agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(approx[k][1] == exact[k][1] for k in exact)
    errors = [abs(approx[k][0] - exact[k][0]) for k in exact]
    tight = [abs(approx[k][0] - e) <= max(2, 0.05 * e) for k, (e, _) in exact.items()]
    assert sum(tight) >= 0.95 * len(tight)
    assert all(err <= max(2, 0.15 * exact[k][0]) for k, err in zip(exact, errors))


def test_preview_keeps_at_most_ten_valid_rows_per_batch(spark, sf001):
    preview = ad_jobs.stream_preview(spark, sf001)
    per_batch = Counter(r.batch_id for r in preview.select("batch_id").collect())
    assert per_batch and all(0 < n <= 10 for n in per_batch.values())
    keys = {(r.topic, r.partition, r.offset) for r in parse_ad_clicks(spark, sf001).collect()}
    assert all((r.topic, r.partition, r.offset) in keys for r in preview.collect())
