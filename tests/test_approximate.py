"""Sketch-based queries stay within their stated error against exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillscope.operators import intervals
from tillscope.plans import intervals as interval_jobs, measures
from tillscope.plans.star import Star


def test_distinct_counts_within_two_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r.year_month: r for r in measures.distinct_counts_approx(spark, data_dir).collect()}
    fact = Star.load(spark, data_dir).fact
    exact = fact.groupBy(F.date_format("date", "yyyy-MM").alias("ym")).agg(
        F.countDistinct("household_key").alias("h"), F.countDistinct("basket_id").alias("b"),
        F.count(F.lit(1)).alias("n")).collect()
    assert set(approx) == {r.ym for r in exact}
    for r in exact:
        got = approx[r.ym]
        assert got.lines == r.n
        assert abs(got.households - r.h) <= 0.02 * r.h
        assert abs(got.baskets - r.b) <= 0.02 * r.b


def test_approximate_percentiles_within_rank_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    row = interval_jobs.interval_quantiles_approx(spark, data_dir).first()
    values = np.sort(np.array([r.days_between for r in
                               intervals.purchase_intervals(Star.load(spark, data_dir).fact).collect()]))
    n = len(values)
    assert row.n_intervals == n
    for q, got in zip((0.25, 0.5, 0.75, 0.9, 0.95, 0.99), (row.p25, row.p50, row.p75, row.p90, row.p95, row.p99)):
        positions = np.nonzero(values == got)[0]
        assert len(positions) > 0
        assert np.min(np.abs(positions - q * n)) <= 0.01 * n
