"""Retention, campaign and basket jobs on small inputs whose results were worked out by hand.

All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import money, products, transactions
from tillscope.operators import attribution, dimensions, lifecycle, measures, retention, slicing


def _date(day: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=day - 1)


def _fact(spark, lines):
    """Lines of (household, day, sales[, product[, basket]])."""
    rows = [dict(household_key=h, day=d, sales_value=s, product_id=rest[0] if rest else 1,
                 basket_id=rest[1] if len(rest) > 1 else 1000 * h + d) for h, d, s, *rest in lines]
    return transactions(spark, rows).withColumn("date", F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("day") - 1))


def test_status_periods(spark):
    fact = _fact(spark, [(1, 1, 5), (1, 10, 5), (1, 10, 5), (1, 30, 5), (2, 50, 5)])
    got = [tuple(r) for r in retention.customer_status_history(fact).orderBy("household_key", "valid_from").collect()]
    assert got == [(1, _date(1), _date(24), "Active", False), (1, _date(25), _date(29), "At-Risk", False),
                   (1, _date(30), _date(44), "Active", False), (1, _date(45), _date(50), "At-Risk", True),
                   (2, _date(50), _date(50), "Active", True)]


def test_return_curve(spark):
    # Absences of 2, 2 and 5 days that ended, and present ones of 3, 0 and 0 days.
    fact = _fact(spark, [(1, 10, 1), (1, 12, 1), (1, 14, 1), (2, 12, 1), (2, 17, 1), (3, 17, 1)])
    got = [tuple(r) for r in retention.return_curve(fact, lifecycle.dim_customer_current(fact)).orderBy("days_away").collect()]
    assert got == [(2, 4, 2, 0.5, 1.0), (5, 1, 1, 0.0, None)]


def test_retention_counts_months_without_purchases(spark):
    fact = _fact(spark, [(1, 1, 10), (1, 70, 5), (2, 5, 7), (3, 70, 2)])  # January and March
    got = [(r.cohort_month.month, r.activity_month.month, r.months_since, r.cohort_households, r.active_households,
            r.retention, r.sales) for r in retention.retention_by_cohort(fact).orderBy("cohort_month", "activity_month").collect()]
    assert got == [(1, 1, 0, 2, 2, 1.0, money(17)), (1, 2, 1, 2, 0, 0.0, money(0)), (1, 3, 2, 2, 1, 0.5, money(5)),
                   (3, 3, 0, 1, 1, 1.0, money(2))]


def test_churn_is_learned_from_earlier_periods(spark):
    # Households 1 to 20 shop every five days; 21 to 40 make some visits at the start of a period and stop.
    lines = [(h, d, 5) for h in range(1, 21) for d in range(1 + h % 5, 240, 5)]
    lines += [(h, d + 30 * (h % 7), 5) for h in range(21, 41) for d in (2, 20)]
    predicted = retention.churn_prediction(_fact(spark, lines))
    rows = predicted.collect()
    known = [r for r in rows if r.churned is not None]
    assert len({r.as_of for r in rows}) == 2 and all(0 <= r.churn_probability <= 1 for r in rows)
    assert {r.churned for r in known} == {True, False}
    assert retention.ranking_quality(predicted).first().right_order > 0.9


def test_significance_of_campaign_effects(spark):
    rows = [(1, h, c, Decimal(0), Decimal(s), True) for h, c, s in
            [(1, "treatment", 10), (2, "treatment", 20), (3, "control", 0), (4, "control", 4)]]
    rows += [(2, 1, "treatment", Decimal(0), Decimal(9), True), (3, 1, "treatment", Decimal(0), Decimal(9), False)]
    frame = spark.createDataFrame(rows, "campaign int, household_key long, cohort string, pre_sales decimal(20,2), "
                                        "post_sales decimal(20,2), window_complete boolean")
    (got,) = attribution.campaign_effect_significance(frame).collect()
    assert (got.campaign, got.treatment_change, got.control_change, got.effect) == (1, 15.0, 2.0, 13.0)
    assert got.standard_error == pytest.approx(5.385, abs=1e-3) and got.z_score == pytest.approx(2.414, abs=1e-3)
    assert got.is_significant


def test_overlapping_campaigns_count_a_redeemer_once(spark):
    campaigns = dimensions.dim_campaign(spark.createDataFrame(
        [("TypeA", 1, 40, 60), ("TypeA", 2, 50, 90)], "description string, campaign int, start_day int, end_day int"))
    redemptions = spark.createDataFrame([(7, 45, 1, 1), (7, 55, 1, 2), (7, 55, 1, 2)],
                                        "household_key long, day int, coupon_upc long, campaign int")
    fact = _fact(spark, [(7, 39, 20), (7, 65, 10), (7, 91, 30), (8, 39, 99)])
    (got,) = attribution.redeemer_lift_by_start_quarter(campaigns, redemptions, fact).collect()
    assert tuple(got) == ("2024-Q1", 2, _date(40), _date(90), 1, money(20), money(30), 0.5)


def test_win_back_coupons(spark):
    fact = _fact(spark, [(1, 10, 8, 1), (1, 10, 5, 2), (1, 11, 5, 2), (1, 11, 50, 9), (2, 30, 4, 1)])
    campaigns = dimensions.dim_campaign(spark.createDataFrame(
        [("TypeA", 1, 20, 40), ("TypeA", 2, 1, 29)], "description string, campaign int, start_day int, end_day int"))
    coupon = spark.createDataFrame([(11, 1, 1), (11, 2, 1), (12, 2, 1), (13, 2, 1), (14, 1, 1), (15, 9, 2), (11, 2, 2)],
                                   "coupon_upc long, product_id long, campaign int")
    got = [tuple(r) for r in attribution.win_back_coupons(
        fact, lifecycle.dim_customer_current(fact), campaigns, coupon).orderBy("coupon_rank").collect()]
    assert got == [(1, 1, 11, money(18), 2), (1, 2, 12, money(10), 1), (1, 3, 13, money(10), 1)]


def test_basket_affinity(spark):
    catalog = products(spark, [dict(product_id=1, commodity_desc="a "), dict(product_id=2, commodity_desc="B"),
                               dict(product_id=3, commodity_desc="C"), dict(product_id=4, commodity_desc="A")])
    fact = _fact(spark, [(1, 1, 1, p, b) for b, held in enumerate([(1, 2, 4), (1,), (2, 3), (4, 2, 2)]) for p in held])
    got = {(r.commodity_a, r.commodity_b): tuple(r)[2:] for r in measures.basket_affinity(fact, catalog).collect()}
    assert set(got) == {("A", "B"), ("B", "C")}
    assert got["A", "B"] == (3, 3, 2, 0.5, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(8 / 9))


def test_sliced_measures_keep_wider_totals(spark):
    catalog = products(spark, [dict(product_id=1, commodity_desc="X", department="GROCERY", brand="Private"),
                               dict(product_id=2, commodity_desc="X", department="TOYS")])
    households = spark.createDataFrame([(1, "Loyalists"), (2, "Lost")], "household_key long, rfm_segment string")
    # Days 367 and 400 lie in 2025; day 5 lies a year before the covered dates of 2025, day 300 does not.
    fact = _fact(spark, [(1, 367, 30, 1), (1, 400, 10, 2), (1, 400, 20, 77), (2, 400, 10, 1), (1, 5, 4, 1), (1, 300, 9, 1)])
    (got,) = slicing.sliced_sales_measures(fact, catalog, households, F.lit(_date(400)), ["department", "rfm_segment"],
                                           {"department": ["GROCERY"], "rfm_segment": ["Loyalists"]}, 2025).collect()
    assert tuple(got) == ("GROCERY", "Loyalists", money(30), 1, 1, 30.0, 0.5, 0.75, 1.0, money(26))


def test_slices_by_calendar_attributes(spark):
    catalog = products(spark, [dict(product_id=1, commodity_desc="X"), dict(product_id=2, commodity_desc="X", department="TOYS")])
    households = spark.createDataFrame([(1, "Active"), (2, "Churned")], "household_key long, current_status string")
    # Days 5 and 371 are in January, day 430 in March; day 5 a year earlier.
    fact = _fact(spark, [(1, 371, 30, 1), (1, 371, 10, 2), (1, 430, 20, 1), (2, 371, 10, 1), (1, 5, 4, 1)])
    calendar = dimensions.dim_calendar(fact).drop("day", "year", "year_month")
    slices = lambda by, where: slicing.sliced_sales_measures(fact, catalog, households, F.lit(_date(430)), by, where, 2025, calendar).collect()
    (january,) = slices(["quarter_name", "month_name"], {"month_name": ["January"], "current_status": ["Active"], "department": ["GROCERY"]})
    assert tuple(january)[:3] == ("Q1", "January", money(30)) and january.category_share == 0.75 and january.segment_share == 0.75
    assert january.sales_yoy == money(26)
    assert {r.month_name: r.total_gross_sales for r in slices(["month_name"], {})} == {"January": money(50), "March": money(20)}


def test_matching_removes_the_bias_of_eager_redeemers(spark):
    # Every household's sales fall by a tenth of its past after the campaign; redeeming adds 5. Redeemers spend most.
    past = {h: 100 + 10 * h for h in range(40)}
    treated = {h for h in past if h >= 20 and h % 2}
    lines = [(h, 110, amount) for h, amount in past.items()]
    lines += [(h, 170, round(0.9 * amount, 2) + 5 * (h in treated)) for h, amount in past.items()] + [(99, 1, 1), (99, 300, 1)]
    campaigns = spark.createDataFrame([(7, 130, 150)], "campaign int, start_day int, end_day int")
    cohorts = spark.createDataFrame([(7, h, "treatment" if h in treated else "control") for h in past], "campaign int, household_key long, cohort string")
    fact = _fact(spark, lines)
    pre_post = attribution.cohort_pre_post(cohorts, campaigns, fact)
    (got,) = attribution.matched_campaign_effect(pre_post, campaigns, fact).collect()
    plain = {r.cohort: r.m for r in pre_post.groupBy("cohort").agg(F.avg(F.col("post_sales") - F.col("pre_sales")).alias("m")).collect()}
    assert (got.matched_households, got.unmatched_households) == (10, 0) and abs(got.effect - 5) < 1
    assert abs(float(plain["treatment"] - plain["control"]) - 5) > 5


def test_matches_lie_within_a_tenth(spark):
    members = [(1, "treatment", 100, 20), (2, "control", 95, 4), (3, "control", 110, 8), (4, "control", 200, 50), (5, "treatment", 0, 3)]
    fact = _fact(spark, [(h, 50, past) for h, _, past, _ in members if past] + [(9, 1, 1)])
    pre_post = spark.createDataFrame([(7, h, cohort, money(0), money(change), True) for h, cohort, _, change in members],
                                     "campaign int, household_key long, cohort string, pre_sales decimal(20,2), post_sales decimal(20,2), window_complete boolean")
    campaigns = spark.createDataFrame([(7, 130, 150)], "campaign int, start_day int, end_day int")
    assert [tuple(r) for r in attribution.matched_campaign_effect(pre_post, campaigns, fact).collect()] == [(7, 1, 1, 20.0, 6.0, 14.0)]


def test_households_have_their_own_thresholds(spark):
    import random
    rng = random.Random(6)
    lines = []
    for h in range(300):  # half return after a week on average, half after a month
        day, usual = rng.randint(1, 20), 7 if h % 2 else 30
        while day <= 700:
            lines.append((h, day, 1))
            day += 1 + int(rng.expovariate(1 / (usual - 0.5)))
    fact = _fact(spark, lines)
    thresholds = retention.household_churn_thresholds(fact)
    rows = thresholds.collect()
    typical = lambda odd: sorted(r.threshold_days for r in rows if r.household_key % 2 == odd)[len(rows) // 4]
    assert 12 < typical(1) < 22 and 50 < typical(0) < 90  # one in ten absences is 2.3 times the mean
    assert all(0.03 < r.share < 0.2 for r in retention.exceeded_thresholds(fact, thresholds).collect() if r.households > 50)
    assert retention.household_churn_thresholds(fact.limit(0)).count() == 0


def test_status_before_a_purchase(spark):
    fact = _fact(spark, [(1, 1, 5), (1, 10, 5), (1, 30, 5), (1, 30, 5)])
    got = {r.status_before: (r.sales, r.lines, r.baskets, r.households) for r in retention.sales_by_prior_status(fact).collect()}
    assert got == {"New": (money(5), 1, 1, 1), "Active": (money(5), 1, 1, 1), "At-Risk": (money(10), 2, 1, 1)}
