"""Plan-shape checks for the scale properties the reports rely on, read from ``explain()``."""

import re

import pytest
from adpulse.plans import ads, keywords, products


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [ads.top_ads_per_province, keywords.top_keywords_per_day, products.area_top_products],
)
def test_top_n_is_limited_inside_tasks_before_the_shuffle(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [keywords.keyword_frequency, ads.area_ad_city_remark],
)
def test_parsing_stays_in_the_jvm(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "MapInArrow" not in plan
    assert "HashAggregate" in plan
