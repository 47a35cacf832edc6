"""Jobs over a small made-up shop whose results were worked out by hand."""

from __future__ import annotations

from os import listdir

import pytest

from rows import money, products, raw, transactions
from tillscope.plans import cleaning, customers, measures, quality, star_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    line = lambda hh, basket, day, product, quantity, sales: dict(
        household_key=hh, basket_id=basket, day=day, product_id=product, quantity=quantity, sales_value=sales)
    tables = {
        "transaction_data": transactions(spark, [
            line(1, 10, 1, 1, 1, 10), line(1, 10, 1, 1, 1, 10), line(1, 10, 1, 2, 2, 6), line(1, 11, 40, 1, 1, 4),
            line(2, 20, 1, 3, 1, 20), line(2, 21, 20, 3, 5, 30), line(3, 30, 40, 9, 1, 5), line(4, 40, 5, 1, 1, 1),
            line(1, 12, 2, 4, 1000, 25),  # fuel
            line(3, 31, 3, 1, 151, 500)]),  # a keying error
        "product": products(spark, [
            dict(product_id=1, commodity_desc="SOUP", brand="Private"), dict(product_id=2, commodity_desc="TEA"),
            dict(product_id=3, commodity_desc="BEEF", department="MEAT"),
            dict(product_id=4, commodity_desc="fuel ", department="KIOSK")]),
        "hh_demographic": raw(spark, "hh_demographic", [dict(household_key=1, age_desc="35-44"), dict(household_key=8)]),
        "campaign_desc": raw(spark, "campaign_desc", [dict(description="TypeA", campaign=1, start_day=10, end_day=9)]),
        "campaign_table": raw(spark, "campaign_table", [dict(description="TypeA", household_key=1, campaign=1),
                                                        dict(description="TypeA", household_key=1, campaign=31)]),
        "coupon": raw(spark, "coupon", [dict(coupon_upc=5, product_id=1, campaign=1)]),
        "coupon_redempt": raw(spark, "coupon_redempt", [dict(household_key=1, day=10, coupon_upc=5, campaign=1)] * 2),
        "causal_data": raw(spark, "causal_data", [dict(product_id=1, store_id=1, week_no=1, display="0", mailer="0")]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *key):
    return [tuple(r) for r in df.orderBy(*key).collect()]


def test_cleaning(spark, shop):
    report = cleaning.cleaning_report(spark, shop).first()
    assert (report.rows_in, report.removed_keyword, report.removed_cap, report.rows_out) == (10, 1, 1, 8)
    assert cleaning.fact_transactions(spark, shop).count() == 8


def test_headline_and_current_states(spark, shop):
    assert rows(customers.at_risk_headline(spark, shop), "at_risk_households") == [(1, money(50))]
    assert tuple(customers.current_status_counts(spark, shop).first()) == (2, 1, 1, 4, 0.25)
    got = {r.household_key: (r.days_since_prior, r.status) for r in customers.customer_status_binary(spark, shop).collect()}
    assert got == {1: (0, "Active"), 2: (20, "Active"), 3: (0, "Active"), 4: (35, "Churned")}
    assert customers.at_risk_drillthrough(spark, shop).count() == 2
    trend = {(r.month_start.month, r.status): r.households for r in customers.status_trend(spark, shop).collect()}
    # At the end of January, households 1, 2 and 4 last shopped 30, 11 and 26 days before, 3 never.
    assert trend == {(1, "Active"): 1, (1, "At-Risk"): 2, (1, "New/Unknown"): 1, (2, "At-Risk"): 2, (2, "Churned"): 2}


def test_sales_measures(spark, shop):
    assert rows(measures.sales_kpis_by_month(spark, shop), "year_month") == [
        ("2024-01", money(77), 6, 4, 19.25), ("2024-02", money(9), 2, 2, 4.5)]
    share = {r.department: r.department_sales for r in measures.category_sales_share(spark, shop).collect()}
    assert share == {"GROCERY": money(31), "MEAT": money(50), None: money(5)}
    private = {r.department: r.private_sales for r in measures.private_label_share(spark, shop).collect()}
    assert private == {"GROCERY": money(25), "MEAT": money(0), None: money(0)}
    risk = {r.department: r.at_risk_sales for r in measures.at_risk_sales_by_department(spark, shop).collect()}
    assert risk == {"GROCERY": money(0), "MEAT": money(50), "KIOSK": money(0)}


def test_quality(spark, shop):
    top = [(r.quantity, r.basket_id, r.commodity_desc) for r in quality.top_quantities(spark, shop).orderBy("rank_no").collect()]
    assert top == [(151, 31, "SOUP"), (5, 21, "BEEF"), (2, 10, "TEA"), (1, 10, "SOUP"), (1, 10, "SOUP")]
    orphans = {r.relationship: r.n for r in quality.orphan_keys(spark, shop).collect()}
    assert orphans["fact_to_product"] == 1 and orphans["enrollment_to_campaign"] == 1
    assert orphans["fact_to_household"] == orphans["redemption_to_campaign"] == 0
    broken = {r.rule: r.n for r in quality.constraint_violations(spark, shop).collect()}
    assert {rule for rule, n in broken.items() if n} == {"fact_dup_key", "redemption_dup_key", "campaign_bad_days"}


def test_stopped_refresh_is_made_good_by_the_next(spark, shop, scratch, monkeypatch):
    clean, broken = f"{scratch}/clean", f"{scratch}/broken"
    star_tables.lifecycle_refresh(spark, shop, clean)
    write, written = star_tables.write_and_read, []

    def stopping(df, session, out_dir, name, *rest):
        if len(written) == 3:
            raise RuntimeError("stopped for the test")
        written.append(name)
        return write(df, session, out_dir, name, *rest)

    monkeypatch.setattr(star_tables, "write_and_read", stopping)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        star_tables.lifecycle_refresh(spark, shop, broken)
    monkeypatch.undo()
    star_tables.lifecycle_refresh(spark, shop, broken)
    assert sorted(listdir(clean)) == sorted(listdir(broken)) and len(listdir(clean)) == 10
    for name in listdir(clean):
        a, b = (spark.read.parquet(f"{folder}/{name}") for folder in (clean, broken))
        assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str), name
