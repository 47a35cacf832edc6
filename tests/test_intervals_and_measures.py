"""Hand cases of purchase intervals, dates and dashboard measures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import products, transactions
from test_customers import _fact
from tillscope.operators import dimensions, intervals, measures

D0 = dt.date(2024, 1, 1)


def _day(n: int) -> dt.date:
    return D0 + dt.timedelta(n - 1)


def test_interval_statistics(spark):
    fact = _fact(spark, [(1, i, _day(d), 1) for i, d in enumerate([1, 1, 2, 4, 8, 18])])
    gaps = intervals.purchase_intervals(fact)
    assert sorted(r.days_between for r in gaps.collect()) == [1, 2, 4, 10]
    s = intervals.interval_stats(gaps).first()
    assert s.n_intervals == 4 and s.mean == pytest.approx(4.25) and s.std == pytest.approx(4.031129, abs=1e-6)
    assert (s.p25, s.p50, s.p75) == (pytest.approx(1.75), pytest.approx(3.0), pytest.approx(5.5))
    fence = intervals.churn_fence(gaps).first()
    assert fence.fence == pytest.approx(11.125) and fence.threshold_to_median == pytest.approx(10.0)


def test_histogram_edges(spark):
    gaps = spark.createDataFrame([(d,) for d in [1, 2, 119, 120, 121]], "days_between int")
    hist = {r.bin: r.n for r in intervals.interval_histogram(gaps).collect()}
    assert len(hist) == 60 and hist[1] == 1 and hist[2] == 1 and hist[60] == 2 and sum(hist.values()) == 4


def test_threshold_windows_are_inclusive(spark):
    rec = spark.createDataFrame([(15,), (30,), (60,), (91,)], "recency_days int")
    got = {r.threshold: r.n for r in intervals.threshold_sensitivity(rec).collect()}
    assert got == {15: 1, 30: 2, 90: 1}


def test_calendar_days(spark):
    trans = transactions(spark, [dict(day=1), dict(day=365), dict(day=7)])
    cal = {r.day: r for r in dimensions.dim_calendar(trans).collect()}
    assert len(cal) == 365
    assert (cal[1].day_name, cal[1].day_of_week, cal[1].is_weekend) == ("Monday", 1, False)
    assert (cal[7].day_name, cal[7].day_of_week, cal[7].is_weekend) == ("Sunday", 7, True)
    assert (cal[365].date, cal[365].week_of_year, cal[365].year) == (dt.date(2024, 12, 30), 1, 2024)
    assert (cal[1].month_name, cal[1].month_short, cal[1].quarter_name, cal[1].year_month) == (
        "January", "Jan", "Q1", "2024-01")


def test_ltm_window_edge(spark):
    fact = _fact(spark, [(1, 1, _day(346), 1), (1, 2, _day(347), 2)])
    catalog = products(spark, [dict(product_id=1, commodity_desc="SOUP", department="A")])
    out = measures.sales_ltm_by_department(fact, catalog, F.lit(_day(711))).collect()
    assert [(r.department, float(r.sales_ltm)) for r in out] == [("A", 2.0)]


def test_year_over_year_leap_day(spark):
    fact = _fact(spark, [(1, 1, dt.date(2024, 2, 28), 10), (1, 2, dt.date(2024, 2, 29), 5),
                         (1, 3, dt.date(2025, 2, 10), 18)])
    trans = transactions(spark, [dict(day=1), dict(day=425)])
    yoy = {r.year_month: r for r in measures.sales_yoy_by_month(fact, dimensions.dim_calendar(trans)).collect()}
    assert (float(yoy["2025-02"].sales_yoy), yoy["2025-02"].sales_yoy_pct) == (3.0, pytest.approx(0.2))
    assert (float(yoy["2024-02"].sales_yoy), yoy["2024-02"].sales_yoy_pct) == (15.0, 0.0)


def test_share_ignores_the_department_filter(spark):
    fact = _fact(spark, [(1, 1, _day(1), 30), (1, 2, _day(1), 70)]).withColumn(
        "product_id", F.col("basket_id"))
    catalog = products(spark, [dict(product_id=1, commodity_desc="X", department="A"),
                               dict(product_id=2, commodity_desc="X", department="B")])
    shares = {r.department: r.share for r in measures.category_sales_share(fact, catalog).collect()}
    assert shares == {"A": pytest.approx(0.3), "B": pytest.approx(0.7)}


def test_redemption_rate_can_exceed_one(spark):
    campaigns = dimensions.dim_campaign(spark.createDataFrame([("TypeA", 1, 10, 20)], "description string, "
                                                              "campaign int, start_day int, end_day int"))
    enrolled = spark.createDataFrame([("TypeA", 1, 1), ("TypeA", 2, 1)], "description string, household_key long, "
                                                                       "campaign int")
    redeemed = spark.createDataFrame([(1, 11, 5, 1), (1, 12, 5, 1), (2, 12, 6, 1)],
                                     "household_key long, day int, coupon_upc long, campaign int")
    r = measures.campaign_counts_by_type(campaigns, enrolled, redeemed).first()
    assert (r.coupons_sent, r.coupons_redeemed, r.redemption_rate) == (2, 3, 1.5)


def test_null_and_none_demographics_become_unknown(spark):
    trans = transactions(spark, [dict(household_key=1), dict(household_key=2), dict(household_key=3)])
    repeated = (1, "None", None, "x ", "y", "z", "1", "None/Unknown")
    demo = spark.createDataFrame(
        [repeated, repeated],
        "household_key long, age_desc string, marital_status_code string, income_desc string, "
        "homeowner_desc string, hh_comp_desc string, household_size_desc string, kid_category_desc string")
    rows = {r.household_key: r for r in dimensions.dim_household(trans, demo).collect()}
    assert len(rows) == 3
    assert (rows[1].age_desc, rows[1].marital_status_code, rows[1].income_desc, rows[1].kid_category_desc) == (
        "Unknown", "Unknown", "x ", "None/Unknown")
    assert rows[2].age_desc == "Unknown" and rows[3].kid_category_desc == "Unknown"


def test_campaign_labels_are_exact(spark):
    df = spark.createDataFrame([("TypeA", 1, 10, 20), ("typeb", 2, 5, 9), ("TypeC", 3, 1, 1)],
                               "description string, campaign int, start_day int, end_day int")
    got = {r.campaign: (r.campaign_type_label, r.duration_days) for r in dimensions.dim_campaign(df).collect()}
    assert got == {1: ("Personalized", 10), 2: (None, 4), 3: ("Mass", 0)}


def test_department_measures_agree_for_small_and_large_catalogs(spark, data_root, monkeypatch):
    from tillscope.plans.star import Star
    star = Star.load(spark, f"{data_root}/odd")
    seg_ref = measures.segment_sales_contribution(star.fact, star.raw.product, star.rfm)
    risk_ref = measures.at_risk_sales_by_department(star.fact, star.raw.product, star.current, star.as_of)
    monkeypatch.setattr(measures, "bounded_broadcast", lambda df: df)  # as for a catalog beyond the bound
    seg = measures.segment_sales_contribution(star.fact, star.raw.product, star.rfm)
    risk = measures.at_risk_sales_by_department(star.fact, star.raw.product, star.current, star.as_of)
    assert sorted(seg.collect(), key=str) == sorted(seg_ref.collect(), key=str)
    assert sorted(risk.collect(), key=str) == sorted(risk_ref.collect(), key=str)


def test_star_slice_filters_and_labels(spark):
    from tillscope.operators.slicing import star_slice
    fact = _fact(spark, [(1, 1, _day(1), 30), (2, 2, _day(2), 70), (3, 3, _day(3), 5)]).withColumn(
        "product_id", F.col("basket_id"))
    catalog = products(spark, [dict(product_id=1, commodity_desc="X", department="A"),
                               dict(product_id=2, commodity_desc="X", department="B")])
    trans = transactions(spark, [dict(day=1), dict(day=40)])
    sliced = star_slice(fact, [(catalog, "product_id"), (dimensions.dim_calendar(trans), "date")],
                        by=["department", "day_name"], where={"department": lambda c: c.isin("A", "B")})
    got = sorted((r.basket_id, r.department, r.day_name) for r in sliced.collect())
    assert got == [(1, "A", "Monday"), (2, "B", "Tuesday")]
    with pytest.raises(ValueError):
        star_slice(fact, [(catalog, "product_id")], by=["no_such_column"])
