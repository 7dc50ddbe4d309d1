"""Jobs that keep stored tables: merged files, profiles, order tables, followed logs and batch-wise bans."""

import random
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.operators.ingest import parse_user_actions
from adpulse.plans import blacklist, products, profiles
from adpulse.sources import datafiles
from adpulse.streaming import action_log
from tests.conftest import assert_same, rows_of


def test_merging_keeps_every_row_and_bounds_the_files(spark):
    rows = [(i, f"day {i % 3}+%" if i % 11 else None, "same" if i % 2 else None) for i in range(900)] * 2
    folder = tempfile.mkdtemp(prefix="adpulse-small-") + "/t"
    for i in range(4):
        spark.createDataFrame(rows[i::4], "i long, day string, x string").repartition(3).write.mode("append").partitionBy("day").parquet(folder)
    target, report = datafiles.merge_files(spark, folder, "day", rows_per_file=250)
    found = {r.day: (r.n_rows, r.files_before, r.files_after) for r in report.collect()}
    counts = Counter(r[1] for r in rows)
    assert {day: n for day, (n, _, _) in found.items()} == counts
    assert all(1 <= after <= min(before, 1 + n // 250) and before == 12 for n, before, after in found.values())
    assert rows_of(datafiles.read_by(spark, target, "day").select("i", "day", "x")) == Counter(rows)
    again, _ = datafiles.merge_files(spark, target, "day", rows_per_file=250)
    assert rows_of(datafiles.read_by(spark, again, "day").select("i", "day", "x")) == Counter(rows)
    assert len({r.file for r in datafiles.data_files(spark, folder, "day").collect()}) == 48


def test_merging_refuses_lost_rows(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="adpulse-small-") + "/t"
    spark.range(100).withColumn("day", F.lit("a")).write.partitionBy("day").parquet(folder)
    sums, calls = datafiles._checksums, []

    def lossy(rows, by):
        calls.append(by)
        return sums(rows.where("id != 5") if len(calls) == 2 else rows, by)

    monkeypatch.setattr(datafiles, "_checksums", lossy)
    with pytest.raises(RuntimeError, match="keep the old files"):
        datafiles.merge_files(spark, folder, "day")


def stored_step_by_step(clicks, listed, stored, threshold):
    """The blacklist rules applied to one batch after another."""
    listed, stored = set(listed), dict(stored)
    batches = defaultdict(Counter)
    for batch, *key in clicks:
        batches[batch][tuple(key)] += 1
    for _, counts in sorted(batches.items()):
        before = set(listed)
        for key, n in counts.items():
            if key[1] in before:
                continue
            if n < threshold:
                stored[key] = stored.get(key, 0) + n
            if n >= threshold or stored[key] >= threshold:
                listed.add(key[1])
    return stored, listed


@pytest.mark.parametrize("seed", [1, 2])
def test_bans_equal_a_run_batch_by_batch(spark, seed):
    rng = random.Random(seed)
    keys = [(f"d{d}", f"u{u}", f"a{a}") for d in range(2) for u in range(8) for a in range(2)]
    clicks = [(rng.randrange(1, 40) * 3, *rng.choice(keys[: rng.randint(1, len(keys))])) for _ in range(900)]
    listed, stored = ["u3", "u99"], {keys[0]: 5, keys[9]: 31, ("d9", "u1", "a0"): 12}
    frames = (
        spark.createDataFrame(clicks, "batch_id long, dt string, userid string, adid string"),
        spark.createDataFrame([(u,) for u in listed], "userid string"),
        spark.createDataFrame([(*k, n) for k, n in stored.items()], "dt string, userid string, adid string, count long"),
    )
    want, banned = stored_step_by_step(clicks, listed, stored, 20)
    assert {(r.dt, r.userid, r.adid): r["count"] for r in blacklist.stored_counts(*frames, 20).collect()} == want
    found = [r.userid for r in blacklist.listed_users(*frames, 20).collect()]
    assert sorted(found) == sorted(banned)


def test_profiles_ignore_repeated_days_and_their_order(spark, sf0001):
    actions = parse_user_actions(spark, sf0001)
    days = [r.date for r in actions.select("date").distinct().collect()]
    table = profiles.profile_table(tempfile.mkdtemp(prefix="adpulse-profiles-"))
    random.Random(3).shuffle(days)
    for day in [*days, days[0], days[-1]]:
        profiles.add_day(spark, table, actions.where(F.col("date") == F.lit(day)), day)
    assert not profiles.add_day(spark, table, actions, days[1])
    assert_same(profiles.current_profiles(spark, table), sf0001, profiles.USER_CATEGORY_PROFILE_SQL)


def test_dimensions_leave_the_callers_views_alone(spark, sf0001):
    spark.range(3).createOrReplaceTempView("product_info")
    products.area_top_products(spark, sf0001).collect()
    assert spark.table("product_info").count() == 3
    spark.catalog.dropTempView("product_info")


def test_following_a_log_over_restarts(spark):
    line = "2026-03-02_{}_s_1_2026-03-02 00:00:01_null_-1_-1_null_null_null_null_1"
    chunks = [[line.format(1), line.format(1), "broken"], [line.format(2), line.format(2) + "\r", ""], [line.format(1), line.format(3), "broken"]]
    arrived, staged, work = (tempfile.mkdtemp(prefix="adpulse-follow-") for _ in range(3))
    for i, chunk in enumerate([*chunks, chunks[0]]):
        with open(f"{staged}/{i}.log", "w", newline="") as f:
            f.write("\n".join(chunk) + "\n")
        shutil.copy(f"{staged}/{i}.log", f"{arrived}/{i}.log")
        if i != 1:
            found = action_log.follow_log(spark, arrived, work, max_files_per_trigger=1)
    assert sorted(r.user_id for r in found.collect()) == [1, 2, 3]
    assert sorted(r.line for r in action_log.followed(spark, work, "rejected").collect()) == ["", "broken"]
    before = len(found.inputFiles())
    assert len(action_log.follow_log(spark, arrived, work).inputFiles()) == before

