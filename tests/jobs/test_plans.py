"""Tests for the physical plan properties that determine whether a job scales."""

import pytest

from tablelearn import streaming
from tablelearn.plans import incomes, leads, stairs
from tablelearn.session import session_setting
from tests.support import assert_same_rows, executed_plans, physical_plan


def test_filters_and_projections_are_pushed_down_through_deduplication(
    spark, tiny_input_dir
):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = physical_plan(leads.lead_hit_ratios(spark, tiny_input_dir))
    assert (
        "EqualTo(split,train)" in plan
        and "company_name" not in plan
        and "website" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        stairs.score_stairs_networks,
        stairs.stairs_softmax_forward,
        stairs.unpivot_pixels,
    ],
)
def test_row_wise_jobs_use_single_scan_without_shuffles_or_python_udfs(
    spark, tiny_input_dir, job
):
    plan = physical_plan(job(spark, tiny_input_dir))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_persons_are_deduplicated_and_joined_once_without_broadcast(
    spark, tiny_input_dir, no_broadcast
):
    with executed_plans(spark) as plans:
        incomes.flatten_income_hierarchy(spark, tiny_input_dir).collect()
    hot_keys_plan, result_plan = [plan for plan in plans if "incomes.parquet" in plan]
    assert (
        "ReadSchema: struct<city_id:bigint>" in hot_keys_plan
        and "geo_" not in result_plan
        and "_salt" in result_plan
    )


def test_result_is_unchanged_after_shuffle_output_and_cache_loss(
    spark, tiny_input_dir, no_broadcast
):
    result = incomes.income_sparse_matrix(spark, tiny_input_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert sorted(result.collect()) == sorted(expected)


def test_call_dates_are_independent_of_session_time_zone(spark, tiny_input_dir):
    expected = streaming.stream_daily_hit_ratio(spark, tiny_input_dir).collect()
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Kiritimati"):
        assert_same_rows(
            streaming.stream_daily_hit_ratio(spark, tiny_input_dir), expected
        )
