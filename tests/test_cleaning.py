"""Hand cases of the cleaning rules, with expected outcomes fixed in advance."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Observation, functions as F

from rows import products, transactions
from tillscope.operators import cleaning

# (case, commodity, quantity, sales, extra columns, expected reason or None when kept)
CASES = [
    (1, "SOUP", 2, "3.00", dict(retail_disc="-0.50", coupon_disc="-0.25"), None),
    (2, "Gasoline-Reg", 10, "30.00", {}, "fuel_keyword"),
    (3, None, 1, "2.00", {}, None),
    (4, "MISC", 23000, "46.00", {}, "unit_price"),
    (5, "MISC", 3, "0.15", {}, None),
    (6, "MISC", 3, "0.14", {}, "unit_price"),
    (7, "SOUP", 0, "1.00", {}, None),
    (8, "SOUP", 0, "0.00", {}, None),
    (9, "SOUP", -1, "1.00", {}, "unit_price"),
    (10, "SOUP", 150, "75.00", {}, None),
    (11, "SOUP", 151, "75.50", {}, "quantity_cap"),
    (12, "SOUP", 1, "1.00", dict(retail_disc="0.01"), "retail_discount"),
    (13, "SOUP", 1, "1.00", dict(retail_disc=None), "retail_discount"),
    (14, "SOUP", 1, "1.00", dict(retail_disc="-0.50", coupon_disc="0.20"), None),
    (15, "SOUP", None, "1.00", {}, None),
    (16, "SOUP", 1, "1.00", dict(day=700), None),
    (17, "SOUP", 1, "1.00", dict(day=701), "after_cutoff"),
    (18, "fuel ", 1, "9.00", {}, "fuel_keyword"),
    (19, "BIOFUEL LAMP OIL", 1, "9.00", {}, "fuel_keyword"),
    (20, "GAS GRILL ACCESSORIES", 1, "9.00", {}, None),
]


def _inputs(spark):
    lines, catalog = [], []
    for case, commodity, qty, sales, extra, _ in CASES:
        lines.append(dict(basket_id=case, product_id=case, quantity=qty, sales_value=sales, **extra))
        if commodity is not None:
            catalog.append(dict(product_id=case, commodity_desc=commodity))
    return transactions(spark, lines), products(spark, catalog)


def test_first_failed_rule_of_each_case(spark):
    trans, catalog = _inputs(spark)
    got = {r.basket_id: r.reason for r in cleaning.with_reason(trans, catalog).collect()}
    assert got == {case: reason for case, *_, reason in CASES}


def test_fact_keeps_exactly_the_passing_lines(spark):
    trans, catalog = _inputs(spark)
    fact = {r.basket_id: r for r in cleaning.clean_transactions(trans, catalog).collect()}
    assert set(fact) == {case for case, *_, reason in CASES if reason is None}
    assert fact[1].total_discount_abs == Decimal("0.75")
    assert fact[14].total_discount_abs == Decimal("0.30")
    assert fact[1].date == dt.date(2024, 1, 1)
    assert fact[16].date == dt.date(2025, 11, 30)


def test_report_balances(spark):
    trans, catalog = _inputs(spark)
    r = cleaning.cleaning_report(trans, catalog).first()
    removed = r.removed_keyword + r.removed_price + r.removed_cap + r.removed_discount + r.removed_cutoff
    assert r.rows_in == len(CASES) == r.rows_out + removed
    assert (r.removed_keyword, r.removed_price, r.removed_cap, r.removed_discount, r.removed_cutoff) == (3, 3, 1, 2, 1)
    kept_sales = sum(Decimal(s) for _, _, _, s, _, reason in CASES if reason is None)
    assert r.revenue_out == kept_sales


def test_audit_of_a_written_fact_equals_the_report(spark, scratch):
    trans, catalog = _inputs(spark)
    for lines in (trans, trans.limit(0)):
        audit = Observation("test")
        cleaning.audited_transactions(lines, catalog, audit).write.mode("overwrite").parquet(f"{scratch}/fact")
        assert cleaning.audit_figures(audit) == cleaning.cleaning_report(lines, catalog).first().asDict()
        assert spark.read.parquet(f"{scratch}/fact").count() == cleaning.clean_transactions(lines, catalog).count()


def test_quarantine_and_fact_partition_the_log(spark):
    trans, catalog = _inputs(spark)
    bad = cleaning.quarantine(trans, catalog)
    fact = cleaning.clean_transactions(trans, catalog)
    assert bad.count() + fact.count() == trans.count()
    assert bad.join(fact, "basket_id").count() == 0


def test_repeated_lines_stay_repeated(spark):
    trans = transactions(spark, [dict(basket_id=1), dict(basket_id=1)])
    catalog = products(spark, [dict(product_id=1, commodity_desc="SOUP")])
    assert cleaning.clean_transactions(trans, catalog).count() == 2


def test_outlier_impact_uses_only_fuel_and_price_rules(spark):
    trans, catalog = _inputs(spark)
    r = cleaning.outlier_impact(trans, catalog).first()
    assert r.rows_before == 20 and r.rows_removed == 6
    assert r.max_qty_before == 23000 and r.max_qty_after == 151


def test_fuel_rule_reads_only_the_product_column(spark):
    trans, catalog = _inputs(spark)
    plan = cleaning.clean_transactions(trans, catalog).where(F.lit(True))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
