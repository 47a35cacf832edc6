"""Purchase-interval jobs: the evidence behind the 30-day churn threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.operators import intervals as ops
from tillscope.plans.common import FACT_SQL_CTES, INTERVALS_SQL_CTES, with_ctes
from tillscope.plans.star import Star


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_intervals(Star.load(spark, data_dir).fact)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct household shopping days of the clean fact."""
    return ops.visit_days(Star.load(spark, data_dir).fact)


VISIT_DAYS_SQL = with_ctes(FACT_SQL_CTES, INTERVALS_SQL_CTES) + "SELECT * FROM visit_days"


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive shopping days of each household."""
    return _intervals(spark, data_dir)


PURCHASE_INTERVALS_SQL = with_ctes(FACT_SQL_CTES, INTERVALS_SQL_CTES) + "SELECT * FROM intervals"


def interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled statistics of all purchase intervals, exact percentiles."""
    return ops.interval_stats(_intervals(spark, data_dir))


INTERVAL_STATS_SQL = with_ctes(FACT_SQL_CTES, INTERVALS_SQL_CTES) + """
SELECT count(*) AS n_intervals, avg(days_between) AS mean, stddev_samp(days_between) AS std,
       min(days_between) AS min, max(days_between) AS max,
       quantile_cont(days_between, 0.25) AS p25, quantile_cont(days_between, 0.5) AS p50,
       quantile_cont(days_between, 0.75) AS p75, quantile_cont(days_between, 0.9) AS p90,
       quantile_cont(days_between, 0.95) AS p95, quantile_cont(days_between, 0.99) AS p99
FROM intervals"""


def interval_histogram(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Histogram of purchase intervals in 60 two-day bins on [0, 120]."""
    return ops.interval_histogram(_intervals(spark, data_dir), cfg)


INTERVAL_HISTOGRAM_SQL = with_ctes(FACT_SQL_CTES, INTERVALS_SQL_CTES) + """
SELECT CAST(b AS INTEGER) AS bin, CAST(2 * (b - 1) AS INTEGER) AS bin_lo, CAST(2 * b AS INTEGER) AS bin_hi,
       count(i.days_between) AS n
FROM range(1, 61) r(b)
LEFT JOIN intervals i ON i.days_between <= 120 AND least(i.days_between // 2 + 1, 60) = b
GROUP BY b"""


def churn_fence(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outlier fence of intervals and the 30-day threshold over the median."""
    return ops.churn_fence(_intervals(spark, data_dir), cfg)


CHURN_FENCE_SQL = with_ctes(FACT_SQL_CTES, INTERVALS_SQL_CTES) + """
SELECT q1, median, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS fence, 30 AS threshold,
       30.0 / NULLIF(median, 0) AS threshold_to_median
FROM (SELECT quantile_cont(days_between, 0.25) AS q1, quantile_cont(days_between, 0.5) AS median,
             quantile_cont(days_between, 0.75) AS q3 FROM intervals)"""


def threshold_coverage(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of intervals at or under each candidate threshold."""
    return ops.threshold_coverage(_intervals(spark, data_dir), cfg)


THRESHOLD_COVERAGE_SQL = with_ctes(FACT_SQL_CTES, INTERVALS_SQL_CTES) + """
SELECT t.threshold, count(i.days_between) AS n_at_or_under,
       coalesce(count(i.days_between) / NULLIF((SELECT count(*) FROM intervals), 0), 0) AS share
FROM (VALUES (14), (30), (90)) t(threshold)
LEFT JOIN intervals i ON i.days_between <= t.threshold
GROUP BY t.threshold"""


def interval_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of intervals for very long histories."""
    return ops.interval_quantiles_approx(_intervals(spark, data_dir))
