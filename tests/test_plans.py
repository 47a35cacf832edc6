"""Physical plans: filters reach the scan, no Python in the hot path, no
cartesian products, bounded broadcasts."""

from __future__ import annotations

import pytest

from tillscope.plans import campaigns, customers, measures, promotions
from tillscope.plans.star import Star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_columns_and_pushes_filters(spark, data_root):
    fact = Star.load(spark, f"{data_root}/sf0.001").fact.select("household_key", "sales_value")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(day), IsNotNull(retail_disc), LessThanOrEqual(day,700)" in plan
    assert "trans_time" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("job", [customers.at_risk_headline, measures.segment_sales_contribution,
                                 campaigns.cohort_pre_post, promotions.promotional_lift_by_department,
                                 measures.empty_slices, customers.fact_monthly_snapshots])
def test_no_python_or_cartesian_operators(spark, data_root, scratch, job):
    import inspect
    kwargs = {"out_dir": scratch} if "out_dir" in inspect.signature(job).parameters else {}
    plan = _plan(job(spark, f"{data_root}/sf0.001", **kwargs))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_results_do_not_depend_on_partition_count(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    before = sorted(customers.dim_rfm_active_quartiles(spark, data_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(customers.dim_rfm_active_quartiles(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


@pytest.mark.parametrize("job", [measures.segment_sales_contribution, campaigns.household_360,
                                 customers.high_value_lapsing, campaigns.campaign_scorecard])
def test_jobs_plan_and_agree_without_adaptive_execution(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    adaptive = sorted(job(spark, data_dir).collect(), key=str)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = sorted(job(spark, data_dir).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert static == adaptive
