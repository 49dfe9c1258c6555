"""Behavior-topic jobs against their expected-result SQL on the shared tables and the odd rows."""

import os

import pytest

from eventide.plans import behavior
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (behavior.user_retention_daily, behavior.USER_RETENTION_DAILY_SQL),
    (behavior.topic_delivery_audit, behavior.TOPIC_DELIVERY_AUDIT_SQL),
    (behavior.pv_uv_daily, behavior.PV_UV_DAILY_SQL),
    (behavior.cart_to_buy_daily, behavior.CART_TO_BUY_DAILY_SQL),
    (behavior.kafka_metadata_columns, behavior.KAFKA_METADATA_COLUMNS_SQL),
    (behavior.behavior_upsert_job, behavior.BEHAVIOR_UPSERT_JOB_SQL),
    (behavior.behavior_fanout_insert, behavior.BEHAVIOR_FANOUT_INSERT_SQL),
    (behavior.pattern_buy_events, behavior.PATTERN_BUY_EVENTS_SQL),
    (behavior.pattern_cart_next_buy, behavior.PATTERN_CART_NEXT_BUY_SQL),
    (behavior.pattern_cart_followed_by_buy, behavior.PATTERN_CART_FOLLOWED_BY_BUY_SQL),
    (behavior.pattern_cart_followed_by_any_buy, behavior.PATTERN_CART_FOLLOWED_BY_ANY_BUY_SQL),
    (behavior.pattern_cart_times, behavior.PATTERN_CART_TIMES_SQL),
    (behavior.pattern_cart_times_range, behavior.PATTERN_CART_TIMES_RANGE_SQL),
    (behavior.pattern_cart_one_or_more, behavior.PATTERN_CART_ONE_OR_MORE_SQL),
    (behavior.pattern_views_until_buy, behavior.PATTERN_VIEWS_UNTIL_BUY_SQL),
    (behavior.pattern_skip_to_next, behavior.PATTERN_SKIP_TO_NEXT_SQL),
    (behavior.pattern_select_views_buy, behavior.PATTERN_SELECT_VIEWS_BUY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_behavior_job_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql)
