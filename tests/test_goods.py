"""Goods jobs against their expected-result SQL on the shared tables and the odd rows."""

import os

import pytest

from eventide.plans import goods
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (goods.goods_catalog_job, goods.GOODS_CATALOG_JOB_SQL),
    (goods.top_types_per_window, goods.TOP_TYPES_PER_WINDOW_SQL),
    (goods.top_category_names_per_window, goods.TOP_CATEGORY_NAMES_PER_WINDOW_SQL),
    (goods.window_top3_rows, goods.WINDOW_TOP3_ROWS_SQL),
    (goods.top3_prices_per_type, goods.TOP3_PRICES_PER_TYPE_SQL),
    (goods.goods_tumble_totals, goods.GOODS_TUMBLE_TOTALS_SQL),
    (goods.goods_hop_totals, goods.GOODS_HOP_TOTALS_SQL),
    (goods.goods_cumulate_totals, goods.GOODS_CUMULATE_TOTALS_SQL),
    (goods.goods_window_assign, goods.GOODS_WINDOW_ASSIGN_SQL),
    (goods.goods_window_mean, goods.GOODS_WINDOW_MEAN_SQL),
    (goods.goods_over_rows_avg, goods.GOODS_OVER_ROWS_AVG_SQL),
    (goods.goods_over_range_avg, goods.GOODS_OVER_RANGE_AVG_SQL),
    (goods.goods_type_join_inner, goods.GOODS_TYPE_JOIN_INNER_SQL),
    (goods.goods_type_join_left, goods.GOODS_TYPE_JOIN_LEFT_SQL),
    (goods.goods_type_join_right, goods.GOODS_TYPE_JOIN_RIGHT_SQL),
    (goods.goods_type_join_full, goods.GOODS_TYPE_JOIN_FULL_SQL),
    (goods.goods_interval_join, goods.GOODS_INTERVAL_JOIN_SQL),
    (goods.goods_window_join_tumble, goods.GOODS_WINDOW_JOIN_TUMBLE_SQL),
    (goods.goods_window_join_hop, goods.GOODS_WINDOW_JOIN_HOP_SQL),
    (goods.goods_lowest_price, goods.GOODS_LOWEST_PRICE_SQL),
    (goods.category_sales_as_of_daily, goods.CATEGORY_SALES_AS_OF_DAILY_SQL),
    (goods.goods_session_join, goods.GOODS_SESSION_JOIN_SQL),
    (goods.goods_cogroup_window, goods.GOODS_COGROUP_WINDOW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_goods_job_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql)
