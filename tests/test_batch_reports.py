import pytest

from adpulse.operators import ingest
from adpulse.plans import activity, ads, corpus, keywords, people, products
from tests.conftest import assert_same

CASES = [
    (keywords.keyword_frequency, keywords.KEYWORD_FREQUENCY_SQL),
    (keywords.keywords_by_initial, keywords.KEYWORDS_BY_INITIAL_SQL),
    (keywords.top_keywords_per_day, keywords.TOP_KEYWORDS_PER_DAY_SQL),
    (keywords.search_keywords_with_prefix, keywords.SEARCH_KEYWORDS_WITH_PREFIX_SQL),
    (activity.action_log_metrics, activity.ACTION_LOG_METRICS_SQL),
    (activity.parse_user_actions_table, activity.PARSE_USER_ACTIONS_SQL),
    (ingest.parse_user_actions, activity.PARSE_USER_ACTIONS_SQL),
    (activity.daily_activity_report, activity.DAILY_ACTIVITY_REPORT_SQL),
    (activity.action_skew_by_user, activity.ACTION_SKEW_BY_USER_SQL),
    (activity.dedupe_action_lines, activity.DEDUPE_ACTION_LINES_SQL),
    (activity.duplicate_log_lines, activity.DUPLICATE_LOG_LINES_SQL),
    (products.area_top_products, products.AREA_TOP_PRODUCTS_SQL),
    (products.product_action_counts, products.PRODUCT_ACTION_COUNTS_SQL),
    (products.product_click_counts, products.PRODUCT_CLICK_COUNTS_SQL),
    (products.products_sorted_by_name, products.PRODUCTS_SORTED_BY_NAME_SQL),
    (ads.top_ads_per_province, ads.TOP_ADS_PER_PROVINCE_SQL),
    (ads.area_ad_city_remark, ads.AREA_AD_CITY_REMARK_SQL),
    (ads.late_ad_clicks, ads.LATE_AD_CLICKS_SQL),
    (ads.duplicate_ad_messages, ads.DUPLICATE_AD_MESSAGES_SQL),
    (ads.ad_counts_with_stored, ads.AD_COUNTS_WITH_STORED_SQL),
    (ads.ad_clicks_excluding_blacklist, ads.AD_CLICKS_EXCLUDING_BLACKLIST_SQL),
    (ads.users_in_both_sources, ads.USERS_IN_BOTH_SOURCES_SQL),
    (ads.ad_users_not_in_visits, ads.AD_USERS_NOT_IN_VISITS_SQL),
    (ads.daily_clicks_both_sources, ads.DAILY_CLICKS_BOTH_SOURCES_SQL),
    (ads.user_ads_and_categories, ads.USER_ADS_AND_CATEGORIES_SQL),
    (ads.route_clicks_by_area_rule, ads.ROUTE_CLICKS_BY_AREA_RULE_SQL),
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.grep_lines, corpus.GREP_LINES_SQL),
    (corpus.whole_file_stats, corpus.WHOLE_FILE_STATS_SQL),
    (people.people_over_age, people.PEOPLE_OVER_AGE_SQL),
    (people.people_avg_age, people.PEOPLE_AVG_AGE_SQL),
    (people.prefixed_usernames, people.PREFIXED_USERNAMES_SQL),
    (ingest.load_people, people.LOAD_PEOPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)
