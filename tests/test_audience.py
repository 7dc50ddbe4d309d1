import datetime
import random
from collections import Counter

import numpy as np
import pytest

from adpulse.operators.ingest import valid_actions
from adpulse.plans import audience
from tests.conftest import assert_same

CASES = [(audience.user_visits, audience.USER_VISITS_SQL), (audience.product_recommendations, audience.PRODUCT_RECOMMENDATIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.fixture
def small_log(spark, tmp_path):
    """A log made up for the test: a pause of exactly 30 minutes, one a second longer, and an ad click at the start."""

    def line(time, orders="null", pays="null"):
        return (f"2024-01-01_1_s_1_2024-01-01 {time}_null_-1_-1_{orders}_{orders}_{pays}_{pays}_1",)

    lines = [line("10:00:00"), line("10:30:00", pays="4"), line("11:00:01", orders="1,2"), line("11:00:02", orders="1"), line("11:00:01", orders="2,3")]
    spark.createDataFrame(lines, "value string").write.parquet(f"{tmp_path}/user_visit_action.parquet")
    ten = int(datetime.datetime(2024, 1, 1, 10, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    click = ("ads", 0, 0, bytearray(f"{ten},North,Town,1,5".encode()), datetime.datetime(2024, 1, 1, 10))
    schema = "topic string, partition int, offset bigint, value binary, timestamp timestamp"
    spark.createDataFrame([click], schema).write.parquet(f"{tmp_path}/ad_click_messages.parquet")
    return str(tmp_path)


def test_a_pause_must_be_longer_than_half_an_hour_to_end_a_visit(spark, small_log):
    visits = audience.user_visits(spark, small_log).orderBy("visit_start").collect()
    assert [(v.actions, v.ad_clicks, v.from_ad, v.paid) for v in visits] == [(2, 1, True, True), (3, 0, False, False)]


def test_recommendations_follow_the_latest_order(spark, small_log):
    assert [tuple(r) for r in audience.product_recommendations(spark, small_log).collect()] == [(1, 2, 1, 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_users_are_in_the_segment_with_the_nearest_centre(spark, request, which):
    shares = audience.interests(valid_actions(spark, request.getfixturevalue(which))).checkpoint()
    rows = audience.segmented(shares).join(shares, "user_id").collect()
    assert len(rows) == shares.count()
    points, own = np.array([r.shares for r in rows]), np.array([r.segment for r in rows])
    assert np.allclose(points.sum(axis=1), 1) and set(own) == set(range(8))
    centres = np.array([points[own == s].mean(axis=0) for s in range(8)])
    distances = np.linalg.norm(points[:, None] - centres[None], axis=2)
    assert np.mean(distances[np.arange(len(own)), own] <= distances.min(axis=1) + 1e-9) >= 0.99


def test_few_different_interests_are_a_segment_each(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 0.0])], "user_id bigint, shares array<double>")
    found = {r.user_id: r.segment for r in audience.segmented(users).collect()}
    assert found[1] == found[3] != found[2] and set(found.values()) == {0, 1}
    assert audience.segmented(users.limit(0)).count() == 0


def test_only_products_that_can_be_recommended_are_scored(spark, tmp_path):
    """Two popular products with 300 partners each; made-up orders, compared with scoring every partner."""
    rng, baskets = random.Random(5), []
    for p in range(10, 310):
        baskets += [(1, p)] * (1 + 3000 // p) + [(2, p)] * (1 + rng.randrange(20))
    baskets += [(1, 2), (1,), (2, 1), (7, 8)]
    line = "2026-03-02_{}_s_1_2026-03-02 10:00:00_null_-1_-1_1_{}_null_null_1"
    rows = [(line.format(u, ",".join(map(str, b))),) for u, b in enumerate(baskets)]
    spark.createDataFrame(rows, "value string").write.parquet(f"{tmp_path}/user_visit_action.parquet")

    together = Counter((a, b) for basket in baskets for a in basket for b in basket if a != b)
    expected = set()
    for user, basket in enumerate(baskets):
        scores = Counter()
        for (has, product), orders in together.items():
            if has in basket and product not in basket:
                scores[product] += orders
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected |= {(user, product, score, rn) for rn, (product, score) in enumerate(best, 1)}
    assert {tuple(r) for r in audience.product_recommendations(spark, str(tmp_path)).collect()} == expected

    pairs = spark.createDataFrame([(a, b, n) for (a, b), n in together.items()], "has long, product_id long, orders long")
    wanted = spark.createDataFrame([([1, 2], 1), ([1, 2], 2)], "ids array<long>, has long")
    assert 10 <= audience._candidates(wanted, pairs, 10).count() < 60
