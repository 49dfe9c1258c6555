"""Activity-line jobs against their expected-result SQL on the shared tables and the odd rows."""

import os

import pytest

from eventide.plans import activity
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (activity.activity_recovery_job, activity.ACTIVITY_RECOVERY_JOB_SQL),
    (activity.activity_running_sum, activity.ACTIVITY_RUNNING_SUM_SQL),
    (activity.activity_running_max, activity.ACTIVITY_RUNNING_MAX_SQL),
    (activity.activity_running_max_by, activity.ACTIVITY_RUNNING_MAX_BY_SQL),
    (activity.activity_running_min_by, activity.ACTIVITY_RUNNING_MIN_BY_SQL),
    (activity.activity_totals_job, activity.ACTIVITY_TOTALS_JOB_SQL),
    (activity.activity_count_tumble, activity.ACTIVITY_COUNT_TUMBLE_SQL),
    (activity.activity_count_slide, activity.ACTIVITY_COUNT_SLIDE_SQL),
    (activity.activity_count_window_all, activity.ACTIVITY_COUNT_WINDOW_ALL_SQL),
    (activity.activity_count_trigger, activity.ACTIVITY_COUNT_TRIGGER_SQL),
    (activity.activity_window_reduce, activity.ACTIVITY_WINDOW_REDUCE_SQL),
    (activity.campaign_daily_report, activity.CAMPAIGN_DAILY_REPORT_SQL),
    (activity.iterate_countdown, activity.ITERATE_COUNTDOWN_SQL),
    (activity.pattern_big_campaign_lines, activity.PATTERN_BIG_CAMPAIGN_LINES_SQL),
    (activity.pattern_mean_condition, activity.PATTERN_MEAN_CONDITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_job_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql)
