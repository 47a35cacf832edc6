"""Every job with a SQL restatement returns what DuckDB computes from
the same raw tables, with the same column names."""

from __future__ import annotations

import inspect
import os

import pytest

from compare import diff, duckdb_for
from tillscope.plans import campaigns, cleaning, customers, incremental, intervals, measures, promotions, quality, retention, star_tables

MODULES = (campaigns, cleaning, customers, incremental, intervals, measures, promotions, quality, retention, star_tables)


def _pairs():
    pairs = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                pairs.append((name, fn, sql))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()


def test_every_job_module_has_sql():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_its_sql(spark, data_root, scratch, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    params = inspect.signature(job).parameters
    df = job(spark, data_dir, out_dir=scratch) if "out_dir" in params else job(spark, data_dir)
    result = duckdb_for(data_dir).execute(sql)
    assert [c[0] for c in result.description] == df.columns
    problem = diff(df.collect(), result.fetchall(), df.columns)
    assert problem is None, problem


@pytest.mark.parametrize("name,job,sql", [p for p in PAIRS if p[0] in {
    "dim_rfm", "fact_monthly_snapshots", "interval_stats", "cohort_pre_post", "metric_summary",
    "promo_lift_matrix", "segment_sales_contribution"}], ids=lambda p: p if isinstance(p, str) else "")
def test_core_jobs_match_their_sql_at_larger_scale(spark, data_root, scratch, name, job, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    params = inspect.signature(job).parameters
    df = job(spark, data_dir, out_dir=scratch) if "out_dir" in params else job(spark, data_dir)
    result = duckdb_for(data_dir).execute(sql)
    problem = diff(df.collect(), result.fetchall(), df.columns)
    assert problem is None, problem
