"""Plan shape: the properties that keep the jobs fast on large inputs.

* native operators stay in the JVM (no Python stage);
* no window function runs without a partition (a single-task window);
* top-k uses the map-side group limit; aggregates combine map-side;
* scans read only the columns a job needs.
"""

import os

import pytest

import eventide.plans.activity as activity
import eventide.plans.behavior as behavior
import eventide.plans.chat as chat
import eventide.plans.goods as goods
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_top_k_uses_group_limit_and_partial_aggregation(spark, small):
    plan = _plan(goods.top_types_per_window(spark, small))
    assert "WindowGroupLimit" in plan
    assert plan.count("HashAggregate") >= 2  # partial and final


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(goods.goods_tumble_totals(spark, small))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert read and all("type" not in line.split("ReadSchema:")[1] for line in read)


def test_interval_join_joins_on_time_bucket(spark, small):
    plan = _plan(goods.goods_interval_join(spark, small))
    assert "_b" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan
                             or "ShuffledHashJoin" in plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_check_detects_a_single_partition_window(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    lines = _plan(df).splitlines()
    hit = [i for i, line in enumerate(lines) if "Window [" in line
           and "Exchange SinglePartition" in " ".join(lines[i + 1:i + 4])]
    assert hit


def test_null_filter_reaches_the_parquet_scan(spark, small):
    plan = _plan(goods.window_top3_rows(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("PushedFilters: [IsNotNull(price)" in line for line in scans)


def test_type_joins_broadcast_the_category_table(spark, small):
    for job in (goods.goods_type_join_inner, goods.goods_type_join_left,
                goods.goods_type_join_right, goods.goods_type_join_full):
        plan = _plan(job(spark, small))
        assert "BroadcastHashJoin" in plan, job.__name__
        assert "SortMergeJoin" not in plan or "LeftAnti" in plan, job.__name__
