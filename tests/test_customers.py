"""Hand cases of RFM scoring, lifecycle bands and monthly snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import money
from tillscope.functions.columns import dashboard_stage, lifecycle_status, recency_score
from tillscope.functions.distributed import rank_scores
from tillscope.operators import lifecycle, rfm


@pytest.mark.parametrize("days,r,stage,current,binary", [
    (0, 5, "Active", "Active", "Active"), (7, 5, "Active", "Active", "Active"),
    (8, 4, "Active", "Active", "Active"), (14, 4, "Active", "Active", "Active"),
    (15, 3, "At-Risk", "At-Risk", "Active"), (30, 3, "At-Risk", "At-Risk", "Active"),
    (31, 2, "Churned", "Churned", "Churned"), (60, 2, "Churned", "Churned", "Churned"),
    (61, 1, "Churned", "Churned", "Churned"), (998, 1, "Churned", "Churned", "Churned"),
    (999, 1, "Churned", "Unknown", "Churned"),
])
def test_recency_bands(spark, days, r, stage, current, binary):
    row = spark.range(1).select(F.lit(days).alias("d")).select(
        recency_score(F.col("d")).alias("r"), lifecycle_status(F.col("d")).alias("current")).first()
    assert row.r == r and row.current == current
    st = spark.range(1).select(rfm.lifecycle_stage(F.lit(r)).alias("s")).first().s
    assert st == stage
    assert ("Churned" if days > 30 else "Active") == binary


@pytest.mark.parametrize("n,expected", [
    (1, [1]), (2, [1, 4]), (3, [1, 2, 4]), (6, [1, 1, 2, 3, 4, 4]), (7, [1, 1, 2, 2, 3, 4, 4]),
])
def test_rank_quartile_scores(spark, n, expected):
    df = spark.createDataFrame([(i, i * 10) for i in range(1, n + 1)], "household_key long, v long")
    got = [r.s for r in rank_scores(df, "household_key", {"v": "s"}).orderBy("v").collect()]
    assert got == expected


def test_rank_ties_break_by_household(spark):
    df = spark.createDataFrame([(5, 1), (3, 1), (9, 1), (1, 2)], "household_key long, v long")
    got = {r.household_key: r.s for r in rank_scores(df, "household_key", {"v": "s"}).collect()}
    assert got == {3: 1, 5: 2, 9: 3, 1: 4}


def _fact(spark, rows):
    """rows: (household, basket, date, sales)."""
    data = [(h, b, (d - dt.date(2024, 1, 1)).days + 1, 1, 1, money(s), money(0), money(0), money(0), 1200, 1, 1, d,
             money(0)) for h, b, d, s in rows]
    return spark.createDataFrame(data, "household_key long, basket_id long, day int, product_id long, quantity int, "
                                       "sales_value decimal(10,2), retail_disc decimal(10,2), "
                                       "coupon_disc decimal(10,2), coupon_match_disc decimal(10,2), trans_time int, "
                                       "store_id long, week_no int, date date, total_discount_abs decimal(10,2)")


def test_active_quartile_edges_and_scores(spark):
    # Six active households with frequencies 1, 1, 1, 1, 2, 3 and one inactive household.
    rows = []
    basket = 0
    for hh, visits in enumerate([1, 1, 1, 1, 2, 3], start=1):
        for _ in range(visits):
            basket += 1
            rows.append((hh, basket, dt.date(2024, 3, 30), 1))
    rows.append((7, 999, dt.date(2024, 1, 1), 1))
    fact = _fact(spark, rows)
    metrics = rfm.rfm_metrics(fact).withColumn("r_score", recency_score(F.col("recency_days")))
    edges = rfm.active_quartile_edges(metrics, ["frequency"]).first()
    assert (edges.frequency_q1, edges.frequency_q2, edges.frequency_q3) == (1.0, 1.0, 1.75)
    scores = {r.household_key: r.f_score for r in rfm.dim_rfm_active_quartiles(fact).collect()}
    assert [scores[h] for h in range(1, 8)] == [1, 1, 1, 1, 4, 4, 1]


def test_segments_use_r_and_f_only(spark):
    cases = [(5, 4, "Champions"), (4, 3, "Loyalists"), (5, 3, "Loyalists"), (4, 1, "Potential Loyal"),
             (3, 4, "At Risk (Intervention)"), (2, 4, "Hibernating"), (1, 4, "Lost")]
    df = spark.createDataFrame(cases, "r int, f int, want string")
    assert df.where(rfm.segment(F.col("r"), F.col("f")) != F.col("want")).count() == 0


def test_monthly_snapshots_fixture(spark):
    fact = _fact(spark, [
        (1, 1, dt.date(2024, 1, 17), 10), (1, 1, dt.date(2024, 1, 17), 5), (1, 2, dt.date(2024, 4, 15), 20),
        (2, 3, dt.date(2024, 3, 1), 7), (2, 4, dt.date(2024, 5, 31), 3)])
    snap = lifecycle.fact_monthly_snapshots(fact).orderBy("household_key", "month_start").collect()
    got = [(r.household_key, r.month_start.month, float(r.monthly_spend), r.monthly_visits,
            float(r.rolling_3m_spend), r.lapsed_days, r.status) for r in snap]
    assert got == [
        (1, 1, 15, 1, 15, 14, "Active"), (1, 2, 0, 0, 15, 43, "Churned"), (1, 3, 0, 0, 15, 74, "Churned"),
        (1, 4, 20, 1, 20, 15, "At-Risk"), (1, 5, 0, 0, 20, 46, "Churned"),
        (2, 1, 0, 0, 0, 999, "New/Unknown"), (2, 2, 0, 0, 0, 999, "New/Unknown"), (2, 3, 7, 1, 7, 30, "At-Risk"),
        (2, 4, 0, 0, 7, 60, "Churned"), (2, 5, 3, 1, 10, 0, "Active")]


def test_two_todays(spark):
    # Last purchase on day 690; facts end on day 700 and the calendar on day 711.
    fact = _fact(spark, [(1, 1, dt.date(2024, 1, 1) + dt.timedelta(689), 1),
                         (2, 2, dt.date(2024, 1, 1) + dt.timedelta(699), 1)])
    current = {r.household_key: r for r in lifecycle.dim_customer_current(fact).collect()}
    assert (current[1].current_lapsed_days, current[1].current_status) == (10, "Active")
    as_of = F.lit(dt.date(2024, 1, 1) + dt.timedelta(710))
    dash = {r.household_key: r for r in lifecycle.recency_by_household_dashboard(fact, as_of).collect()}
    assert (dash[1].days_since_last_purchase, dash[1].lifecycle_stage) == (21, "At-Risk")


def test_dashboard_stage_without_purchase_is_null(spark):
    assert spark.range(1).select(dashboard_stage(F.lit(None).cast("int")).alias("s")).first().s is None


def test_monetary_sums_to_fact_sales(spark, data_root):
    from tillscope.plans.star import Star
    star = Star.load(spark, f"{data_root}/sf0.001")
    total = star.fact.agg(F.sum("sales_value")).first()[0]
    assert star.rfm.agg(F.sum("monetary")).first()[0] == total
    snap = lifecycle.fact_monthly_snapshots(star.fact)
    assert snap.agg(F.sum("monthly_spend")).first()[0] == total
    n_hh = star.rfm.count()
    per_month = snap.groupBy("month_start").count().select("count").distinct().collect()
    assert [r[0] for r in per_month] == [n_hh]
    assert Decimal(total) > 0


def test_rfm_history_ends_with_the_current_scores(spark, data_root):
    from tillscope.plans.star import Star
    star = Star.load(spark, f"{data_root}/sf0.01")
    last = star.fact.agg(F.max("date")).first()[0]
    history = rfm.rfm_history(star.fact).where(F.col("month_end") == F.lit(last)).drop("month_end")
    if history.count() == 0:
        pytest.skip("the last clean date is not a month end")
    assert sorted(history.collect()) == sorted(star.rfm.select(*history.columns).collect())
