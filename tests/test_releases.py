"""Corrected days, differences between releases, and recommendations, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from rows import products, transactions
from tillscope.operators.changes import _both_sides, _unlike_parts, row_changes
from tillscope.operators.recommendations import first_purchases, new_product_recommendations
from tillscope.plans import releases
from tillscope.plans.common import write_and_read
from tillscope.plans.releases import STAR_KEYS, WITHOUT_LOG, compare_releases, load_delivery
from tillscope.plans.star import Star
from tillscope.plans.star_tables import star_table_builders, write_star
from tillscope.sources.deliveries import add_delivery, current_lines, registered
from tillscope.sources.sinks import read_table
from tillscope.sources.tables import read_raw_tables


def _changes(old, new, keys=()):
    return sorted(((r.change, r.copies, r.old and tuple(r.old), r.new and tuple(r.new)) for r in row_changes(old, new, keys).collect()), key=repr)


def test_rows_with_a_key_change_and_others_only_come_and_go(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k int, v string")
    old, new = table((1, "a"), (2, None), (3, "c"), (None, "x")), table((1, "b"), (2, None), (4, "d"), (None, "y"))
    assert _changes(old, new, ["k"]) == [("added", 1, None, (4, "d")), ("changed", 1, (1, "a"), (1, "b")),
                                         ("changed", 1, (None, "x"), (None, "y")), ("removed", 1, (3, "c"), None)]
    assert {r[0] for r in _changes(old, new)} == {"added", "removed"} and len(_changes(old, new)) == 6
    assert _changes(old, old, ["k"]) == [] and _changes(old.limit(0), old.limit(0)) == []


def test_repeated_rows_match_as_often_as_both_tables_hold_them(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k int, v string")
    old, new = table((1, "a"), (1, "a"), (1, "a")), table((1, "a"), (1, "b"), (2, "b"), (2, "b"))
    assert _changes(old, new) == [("added", 1, None, (1, "b")), ("added", 2, None, (2, "b")), ("removed", 2, (1, "a"), None)]
    assert [r[0] for r in _changes(old, new, ["k"])] == ["added", "added", "changed", "removed"]


def test_only_parts_that_differ_are_compared_by_row(spark):
    table = lambda *rows: spark.createDataFrame(rows, "day int, a int, b int")
    same = [(1, i, i) for i in range(50)]
    old = table(*same, (2, None, 5), (3, 1, 1), (3, 1, 1), (None, 1, 1), (4, 0, 0))
    new = table(*reversed(same), (2, 5, None), (3, 2, 2), (3, 2, 2), (None, 1, 2), (4, 0, 0))
    whole, parts = row_changes(old, new), row_changes(old, new, part="day")
    assert whole.count() == 6 and sorted(map(repr, whole.collect())) == sorted(map(repr, parts.collect()))
    assert sorted(r[0] or 0 for r in _unlike_parts(_both_sides(old, new), old.columns, "day").collect()) == [0, 2, 3]


def test_later_deliveries_replace_their_days(spark, scratch):
    lines = lambda *rows: {"log": spark.createDataFrame(rows, "day int, v string")}
    add_delivery(spark, scratch, "first", lines((1, "a"), (2, "b"), (3, "c"), (None, "n")))
    add_delivery(spark, scratch, "second", lines((2, "B"), (9, "outside")), (2, 3))
    add_delivery(spark, scratch, "third", lines((3, "C")), (3, 3))
    add_delivery(spark, scratch, "second", lines((2, "never read")), (2, 3))
    got = sorted(r.v for r in current_lines(spark, scratch, "log").collect())
    assert got == ["B", "C", "a", "n"] and [r.delivery for r in registered(spark, scratch)] == ["first", "second", "third"]
    add_delivery(spark, scratch, "all", lines((5, "e")))
    assert [r.v for r in current_lines(spark, scratch, "log").collect()] == ["e"]


def test_a_correction_equals_a_full_rebuild_also_after_a_stop(spark, data_root, scratch, monkeypatch):
    raw = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    log, star_dir = raw.transaction_data, f"{scratch}/star"
    load_delivery(raw, star_dir, "whole", log)
    again = log.where("day between 400 and 690 and household_key % 3 != 0 and day != 410")

    def stopped(*args):
        if args[3] == "dim_rfm":
            raise KeyboardInterrupt
        return write_and_read(*args)

    monkeypatch.setattr(releases, "write_and_read", stopped)
    with pytest.raises(KeyboardInterrupt):
        load_delivery(raw, star_dir, "again", again, (400, 690))
    monkeypatch.undo()
    for _ in range(2):
        load_delivery(raw, star_dir, "again", again, (400, 690))
    right = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    right.transaction_data = log.where("day not between 400 and 690").union(again)
    star = Star(right)
    assert row_changes(current_lines(spark, star_dir, "fact_transactions"), star.fact).isEmpty()
    for name, build in star_table_builders(star, star.fact):
        if name not in WITHOUT_LOG:
            assert row_changes(read_table(spark, f"{star_dir}/{name}"), build()).isEmpty(), name


def test_compared_releases_add_up(spark, data_root, scratch):
    old = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    new = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    old.transaction_data = old.transaction_data.where("day <= 600")
    new.product = new.product.withColumn("brand", F.when(F.col("product_id") % 2 == 0, "Own").otherwise(F.col("brand")))
    for raw, folder in ((old, "old"), (new, "new")):
        write_star(Star(raw), f"{scratch}/{folder}")
    report = {r.table_name: r for r in compare_releases(spark, f"{scratch}/old", f"{scratch}/new", f"{scratch}/changes").collect()}
    assert set(report) == set(STAR_KEYS)
    for r in report.values():
        assert r.unchanged + r.changed + r.removed == r.rows_old and r.unchanged + r.changed + r.added == r.rows_new
    even = new.product.where("product_id % 2 = 0").count()
    assert (report["dim_product"].changed, report["dim_product"].added) == (even, 0)
    assert report["fact_transactions"].added == Star(new).fact.where("day > 600").count() and report["fact_transactions"].removed == 0
    changes = read_table(spark, f"{scratch}/changes/dim_product_changes")
    assert changes.where("not old.brand <=> 'Own' and new.brand = 'Own' and old.product_id = new.product_id").count() == even


def _fact(spark, lines):
    """Lines of (household, day, product)."""
    rows = [dict(household_key=h, day=d, product_id=p, basket_id=1000 * h + d) for h, d, p in lines]
    return transactions(spark, rows).withColumn("date", F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("day") - 1))


def test_recommends_new_products_by_taste(spark):
    # Every ten days a household buys one of the 60 products of its own department.
    rng = random.Random(5)
    lines = [(h, 10 * i + 1, rng.randint(1, 60) + (100 if h > 20 else 0)) for h in range(1, 41) for i in range(18)]
    lines += [(50, 60, 1)]  # does not shop any more
    catalog = products(spark, [dict(product_id=p, commodity_desc="x", department="A" if p < 100 else "B")
                               for p in [*range(1, 61), *range(101, 161)]])
    fact = _fact(spark, lines)
    got = new_product_recommendations(fact, catalog, n=3).collect()
    latest = max(r.as_of for r in got)
    assert {(latest - r.as_of).days for r in got} == {0, 30} and latest == dt.date(2024, 1, 1) + dt.timedelta(days=170)
    assert len(got) == 2 * 40 * 3 and len({(r.as_of, r.household_key, r.product_rank) for r in got}) == len(got)
    first = {(r.household_key, r.product_id): r.first_date for r in first_purchases(fact, []).collect()}
    for r in got:
        bought = first.get((r.household_key, r.product_id))
        assert bought is None or bought > r.as_of
        assert r.bought == (None if r.as_of == latest else bought is not None and (bought - r.as_of).days <= 30)
    tested = [r for r in got if r.bought is not None]
    assert sum((r.product_id > 100) == (r.household_key > 20) for r in tested) > 0.9 * len(tested)


def test_recommendations_run_out_with_the_catalog(spark):
    catalog = products(spark, [dict(product_id=p, commodity_desc="x") for p in (1, 2, 3)])
    fact = _fact(spark, [(1, 100, 1), (1, 100, 2), (1, 100, 9), (2, 99, 1)])
    got = {(r.household_key, r.product_rank): r.product_id for r in new_product_recommendations(fact, catalog).collect()}
    assert got == {(1, 1): 3, (2, 1): 2, (2, 2): 3}
    assert new_product_recommendations(fact.limit(0), catalog).collect() == []


def test_departments_that_nobody_bought_from_are_recommended_last(spark):
    catalog = products(spark, [dict(product_id=p, commodity_desc="x", department="OLD" if p < 4 else "NEW") for p in range(1, 6)])
    got = new_product_recommendations(_fact(spark, [(1, 100, 1), (2, 100, 2), (3, 100, 3)]), catalog).collect()
    assert [r.product_id for r in sorted(got, key=lambda r: r.product_rank) if r.household_key == 1] == [2, 3, 4, 5]
    # Nor does it matter that no product of the catalog was ever bought.
    got = new_product_recommendations(_fact(spark, [(1, 100, 9)]), catalog).collect()
    assert sorted((r.product_rank, r.product_id) for r in got) == [(i, i) for i in range(1, 6)]
