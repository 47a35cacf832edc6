"""Hand cases of campaign cohorts, difference-in-differences and promotion lift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import products
from test_customers import _fact
from test_intervals_and_measures import _day
from tillscope.operators import attribution, dimensions, promotions


def _campaign_inputs(spark):
    campaigns = dimensions.dim_campaign(spark.createDataFrame(
        [("TypeC", 1, 100, 130)], "description string, campaign int, start_day int, end_day int"))
    enrolled = spark.createDataFrame([("TypeC", h, 1) for h in (1, 2, 3)],
                                     "description string, household_key long, campaign int")
    redeemed = spark.createDataFrame([(1, 110, 7, 1)], "household_key long, day int, coupon_upc long, campaign int")
    lines = [(1, 1, _day(70), 40), (1, 2, _day(99), 60), (1, 3, _day(131), 18), (1, 4, _day(160), 100)]
    # Spend on campaign days and outside both windows must be ignored.
    lines += [(1, 5 + i, _day(d), 999) for i, d in enumerate([69, 100, 130, 161])]
    lines += [(2, 20, _day(80), 200), (2, 21, _day(140), 208), (3, 30, _day(80), 200), (3, 31, _day(140), 208)]
    return campaigns, enrolled, redeemed, _fact(spark, lines)


def test_lifts_on_the_worked_example(spark):
    campaigns, enrolled, redeemed, fact = _campaign_inputs(spark)
    cohorts = attribution.campaign_cohorts(campaigns, enrolled, redeemed)
    assert sorted((r.household_key, r.cohort) for r in cohorts.collect()) == [
        (1, "treatment"), (2, "control"), (3, "control")]
    pre_post = attribution.cohort_pre_post(cohorts, campaigns, fact)
    got = {r.household_key: (float(r.pre_sales), float(r.post_sales)) for r in pre_post.collect()}
    assert got == {1: (100.0, 118.0), 2: (200.0, 208.0), 3: (200.0, 208.0)}
    assert attribution.did_net_lift(pre_post, campaigns).first().net_incremental_lift == pytest.approx(0.005)
    by_type = attribution.did_lift_by_type(pre_post, campaigns).first()
    assert (by_type.redeemer_lift, by_type.control_lift, by_type.net_lift) == (
        pytest.approx(0.18), pytest.approx(0.04), pytest.approx(0.14))
    lift = attribution.redeemer_lift_by_campaign(campaigns, redeemed, fact).first()
    assert (lift.redeemers, float(lift.pre_sales), lift.redeemer_lift) == (1, 100.0, pytest.approx(0.18))


def test_redeeming_outside_the_window_is_in_neither_cohort(spark):
    campaigns, enrolled, _, _ = _campaign_inputs(spark)
    redeemed = spark.createDataFrame([(2, 90, 7, 1)], "household_key long, day int, coupon_upc long, campaign int")
    cohorts = attribution.campaign_cohorts(campaigns, enrolled, redeemed)
    assert sorted((r.household_key, r.cohort) for r in cohorts.collect()) == [(1, "control"), (3, "control")]


def test_promotion_lift_matrix_and_synergy(spark):
    # Four product-store-weeks selling 100 (no promotion), 233 (display), 212 (mailer) and 471 (both).
    units = {1: 100, 2: 233, 3: 212, 4: 471}
    fact = _fact(spark, [(1, p, _day(1), 1) for p in units]).withColumn("product_id", F.col("basket_id"))
    fact = fact.withColumn("quantity", F.col("basket_id").cast("int"))
    fact = fact.withColumn("quantity", F.element_at(F.create_map(*[
        x for k, v in units.items() for x in (F.lit(k), F.lit(v))]), F.col("product_id")).cast("int"))
    causal = spark.createDataFrame([(1, 1, 1, "0", "0"), (2, 1, 1, "A", "0"), (3, 1, 1, "0", "M"),
                                    (4, 1, 1, "A", "M"), (4, 1, 1, "A", "M")],
                                   "product_id long, store_id long, week_no int, display string, mailer string")
    matrix = {(r.display, r.mailer): r.lift for r in promotions.promo_lift_matrix(fact, causal).collect()}
    assert matrix == {("0", "0"): 0.0, ("A", "0"): pytest.approx(1.33), ("0", "M"): pytest.approx(1.12),
                      ("A", "M"): pytest.approx(3.71)}
    syn = promotions.promo_synergy(promotions.promo_lift_matrix(fact, causal)).first()
    assert (syn.additive_lift, syn.synergy) == (pytest.approx(2.45), pytest.approx(1.26))
    catalog = products(spark, [dict(product_id=p, commodity_desc="X", department="D") for p in units])
    dept = promotions.promotional_lift_by_department(fact, causal, catalog).first()
    assert (dept.baseline_units, dept.promotional_lift) == (100, pytest.approx(9.16))


def test_conflicting_promotion_codes_are_unmatched(spark):
    causal = spark.createDataFrame([(1, 1, 1, "0", "0"), (1, 1, 1, "A", "0")],
                                   "product_id long, store_id long, week_no int, display string, mailer string")
    assert promotions.promotion_codes(causal).count() == 0
