"""Distributed exact ranks and quantiles against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tillscope.functions import distributed
from tillscope.functions.periods import with_period_value
from tillscope.functions.distributed import exact_quantiles, rank_scores, with_positions


def _brute_score(r: int, n: int) -> int:
    return 1 if n == 1 else max(1, (4 * (r - 1) + n - 2) // (n - 1))


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_positions_match_a_sort(spark, parts):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 20, size=500)
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "k long, v long")
    pos = {r.k: r._before for r in with_positions(df, ["v", "k"], num_partitions=parts).collect()}
    order = sorted(range(500), key=lambda i: (values[i], i))
    assert [pos[k] for k in order] == list(range(500))


def test_rank_scores_match_closed_form(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 5, size=1499)
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "household_key long, v long")
    got = {r.household_key: r.s for r in rank_scores(df, "household_key", {"v": "s"}).collect()}
    order = sorted(range(1499), key=lambda i: (values[i], i))
    assert [got[k] for k in order] == [_brute_score(r, 1499) for r in range(1, 1500)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.integers(1, 6))
def test_quantiles_match_numpy(spark, values, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame([(v,) for v in values], "v long")
        probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
        row = exact_quantiles(df, "v", probs).first()
        want = np.percentile(np.array(values, dtype=float), [p * 100 for p in probs], method="linear")
        assert [row[f"p_{i}"] for i in range(len(probs))] == pytest.approx(list(want))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_grouped_quantiles_and_nulls(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("a", 4.0), ("a", 10.0), ("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p_0, r.p_1) for r in exact_quantiles(df, "v", [0.25, 0.5], ["g"]).collect()}
    assert got == {"a": (pytest.approx(1.75), pytest.approx(3.0)), "b": (5.0, 5.0)}


@pytest.mark.parametrize("bound", [0, 1000])
def test_skew_safe_join_matches_a_plain_join(spark, bound):
    from tillscope.functions.distributed import skew_safe_join
    # One hot key holds most of the large side.
    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)], "k long, v long")
    small = spark.createDataFrame([(k, f"label{k}") for k in range(0, 300, 6)], "k long, label string")
    for how in ("inner", "left"):
        got = sorted(skew_safe_join(big, small, ["k"], how, max_broadcast_bytes=bound, salts=4).collect())
        want = sorted(big.join(small, ["k"], how).collect())
        assert got == want


def test_salted_paths_of_the_household_joins(spark, data_root):
    from tillscope.operators import lifecycle, slicing
    from tillscope.plans.star import Star
    star = Star.load(spark, f"{data_root}/odd")
    for build in (lambda b: slicing.kpis_by_household_labels(star.fact, star.households, ["age_desc"], b),
                  lambda b: lifecycle.at_risk_drillthrough(star.fact, star.current, max_broadcast_bytes=b)):
        assert sorted(build(0).collect(), key=str) == sorted(build(2_000_000).collect(), key=str)


def test_period_values_are_joined_without_copies(spark, monkeypatch):
    monkeypatch.setattr(distributed, "fits_broadcast", lambda *args: False)
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 9, "c"), (2, 5, "d")], "k int, day int, v string")
    periods = spark.createDataFrame([(1, 4, 6, "x"), (2, 6, 9, "y")], "k int, valid_from int, valid_to int, status string")
    found = with_period_value(rows, periods, "k", "day", "status")
    assert {r.v: r.status for r in found.collect()} == {"a": "x", "b": "x", "c": None, "d": None}
    assert "_salt" not in found._jdf.queryExecution().toString()
